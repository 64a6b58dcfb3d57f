"""Null-safe, skew-tolerant joins of per-group lookup tables onto rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bricktape.functions.columns import all_of, total
from bricktape.storage.scratch import store_measured

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
HOT_KEY_ROW_THRESHOLD = 10_000
MAX_HOT_KEYS = 4096
NUM_SALT_BUCKETS = 64

_SALT_COLUMN = "_salt"


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on same-named key columns using null-safe equality."""
    right_aliases = {name: f"_right_{name}" for name in key}
    condition = all_of(
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


class Lookup:
    """A per-group lookup table, materialised and measured once, for joining onto large tables.

    A table of at most ``max_broadcast_bytes`` is broadcast to avoid a shuffle. Larger tables use
    a sort-merge join in which keys with at least ``hot_rows`` rows are salted across ``salts``
    buckets; lookup rows for all other keys are not replicated.
    ``measured`` holds the table's ``rows`` and ``bytes``, and the aggregates in ``also_measure``.
    """

    def __init__(
        self,
        lookup_df: DataFrame,
        key: Sequence[str],
        *,
        also_measure: Sequence[Column] = (),
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
        hot_rows: int = HOT_KEY_ROW_THRESHOLD,
        salts: int = NUM_SALT_BUCKETS,
    ):
        total_bytes = total(_estimate_row_bytes(lookup_df)).alias("bytes")
        self.facts, self.measured = store_measured(
            lookup_df, total_bytes, *also_measure
        )
        self._fits_broadcast = self.measured.bytes <= max_broadcast_bytes
        self._key = list(key)
        self._hot_rows = hot_rows
        self._salts = salts

    def attach_to(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the lookup table onto ``df`` using null-safe key equality."""
        if self._fits_broadcast:
            return null_safe_join(df, F.broadcast(self.facts), self._key, how)
        num_salts = F.when(self._is_hot_in(df), self._salts).otherwise(1)
        # Derive the salt from the row's content so partitioning is deterministic on task retries.
        salted_df = df.withColumn(_SALT_COLUMN, F.pmod(F.hash(*df.columns), num_salts))
        replicated_df = self.facts.withColumn(
            _SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return null_safe_join(
            salted_df, replicated_df.hint("merge"), [*self._key, _SALT_COLUMN], how
        ).drop(_SALT_COLUMN)

    def _is_hot_in(self, df: DataFrame) -> Column:
        """Return a predicate matching the hot keys in ``df``, capped at the top ``MAX_HOT_KEYS``.

        A key excluded by the cap holds at most ``1 / MAX_HOT_KEYS`` of the rows. A stream's keys
        can't be counted in advance, so all of them are treated as hot.
        """
        if df.isStreaming:
            return F.lit(True)
        key = F.xxhash64(*self._key)
        hot_key_counts = (
            df.groupBy(key.alias("key"))
            .count()
            .filter(F.col("count") >= self._hot_rows)
        )
        return key.isin(
            [
                row.key
                for row in hot_key_counts.orderBy(F.desc("count")).take(MAX_HOT_KEYS)
            ]
        )


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate in-memory row size: 8 bytes per row, field and array element, plus string bytes."""
    row_bytes = F.lit(8 * (1 + len(df.columns))).cast("bigint")
    for name, dtype in df.dtypes:
        if dtype == "string":
            row_bytes += F.coalesce(F.octet_length(name), F.lit(0))
        elif dtype.startswith("array"):
            row_bytes += 8 * F.coalesce(F.array_size(name), F.lit(0))
    return row_bytes
