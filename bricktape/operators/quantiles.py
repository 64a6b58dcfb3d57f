"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all values of a group in one task's memory. This module gets the same
results by histogram refinement. A histogram, partially aggregated before the shuffle, identifies
the few buckets that contain the target ranks. Only their values are processed further: oversized
buckets are split into finer buckets, and finally into distinct values.

Each bucket records its group's row count (``_rows``), its own row count (``_size``), its minimum
and maximum (``_low``, ``_high``), and the number of group values that precede it (``_before``).
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bricktape.functions.columns import ColumnOrName, any_of
from bricktape.functions.parsing import finite_or_null
from bricktape.operators.joins import Lookup

MAX_SORTED_ROWS = 1_000_000

_INITIAL_BUCKETS_PER_LOG_UNIT = 1024
_BUCKETS_PER_SPLIT = 4096


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: ColumnOrName,
    levels: Mapping[str, float],
    *,
    min_rows: int = 1,
    max_sorted_rows: int = MAX_SORTED_ROWS,
) -> DataFrame:
    """Return ``rows`` and the named quantiles per group with at least ``min_rows`` finite values.

    The quantile at level p is interpolated linearly at position p(n-1) of the sorted values. Only
    two buckets per level are sorted, each with at most ``max_sorted_rows`` distinct values. ``df``
    is read at least twice, so it should be a stored table or a checkpoint.
    """
    values = df.select(*group_cols, finite_or_null(value_col).alias("_value")).dropna(
        subset="_value"
    )
    has_target_rank = _contains_target_rank(levels.values())
    buckets = _build_initial_buckets(values, group_cols).filter(
        has_target_rank & (F.col("_rows") >= min_rows)
    )
    needs_split = (F.col("_size") > max_sorted_rows) & (F.col("_low") < F.col("_high"))
    while True:
        bucket_lookup = Lookup(
            buckets,
            group_cols,
            also_measure=[F.count_if(needs_split).alias("too_full")],
        )
        bucketed_values = bucket_lookup.attach_to(values).filter(
            "_value BETWEEN _low AND _high"
        )
        if not bucket_lookup.measured.too_full:
            break
        buckets = _split_buckets(
            bucketed_values, group_cols, _equal_width_bucket()
        ).filter(has_target_rank)

    distinct_values = _split_buckets(
        bucketed_values, group_cols, F.col("_value")
    ).filter(has_target_rank)
    quantiles = [
        _interpolate_quantile(level).alias(name) for name, level in levels.items()
    ]
    group_quantiles = distinct_values.groupBy(*group_cols, "_rows").agg(*quantiles)
    return group_quantiles.withColumnRenamed("_rows", "rows")


def _build_initial_buckets(values: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Build log-scale buckets, which keeps the bucket count bounded for any value range."""
    bucket_id = F.floor(
        F.signum("_value") * F.log1p(F.abs("_value")) * _INITIAL_BUCKETS_PER_LOG_UNIT
    )
    buckets = (
        values.groupBy(*group_cols, bucket_id.alias("_part"))
        .agg(*_bucket_aggregates())
        .drop("_part")
    )
    group_window = Window.partitionBy(*group_cols)
    preceding_count = F.sum("_size").over(group_window.orderBy("_low")) - F.col("_size")
    return buckets.withColumns(
        {"_rows": F.sum("_size").over(group_window), "_before": preceding_count}
    )


def _split_buckets(
    bucketed_values: DataFrame, group_cols: Sequence[str], bucket_id: Column
) -> DataFrame:
    """Build finer buckets from values joined to their current bucket.

    The result is partitioned by group, so the window here and the downstream aggregation can
    share one shuffle.
    """
    parent_key = [*group_cols, "_rows", "_before"]
    buckets = (
        bucketed_values.groupBy(*parent_key, bucket_id.alias("_part"))
        .agg(*_bucket_aggregates())
        .drop("_part")
    )
    offset_in_parent = F.sum("_size").over(
        Window.partitionBy(*parent_key).orderBy("_low")
    ) - F.col("_size")
    return buckets.repartition(*group_cols).withColumn(
        "_before", F.col("_before") + offset_in_parent
    )


def _bucket_aggregates() -> list[Column]:
    return [
        F.count("*").alias("_size"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    ]


def _equal_width_bucket() -> Column:
    """Return the value's equal-width sub-bucket index.

    A bucket's minimum and maximum always land in different sub-buckets, so splitting terminates.
    """
    fraction = F.try_divide(
        F.col("_value") - F.col("_low"), F.col("_high") - F.col("_low")
    )
    return F.floor(fraction * _BUCKETS_PER_SPLIT)


def _quantile_position(level: float) -> Column:
    return float(level) * (F.col("_rows") - 1)


def _contains_rank(rank: Column) -> Column:
    return (rank - F.col("_before")).between(0, F.col("_size") - 1)


def _contains_target_rank(levels: Iterable[float]) -> Column:
    return any_of(
        _contains_rank(round_fn(_quantile_position(level)))
        for level in levels
        for round_fn in (F.floor, F.ceil)
    )


def _interpolate_quantile(level: float) -> Column:
    position = _quantile_position(level)
    lower = F.max(F.when(_contains_rank(F.floor(position)), F.col("_low")))
    upper = F.max(F.when(_contains_rank(F.ceil(position)), F.col("_low")))
    return lower + (position - F.floor(position)) * (upper - lower)
