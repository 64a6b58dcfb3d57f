"""A deduplicated document table and shared helpers for cross-document operators."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bricktape.functions.columns import total
from bricktape.operators.joins import Lookup

# These jobs join many narrow tables, whose hash tables take several times their measured size.
MAX_BROADCAST_BYTES = 2 << 20


@dataclass(frozen=True)
class Corpus:
    """Documents unique by ``doc_id``. ``rows`` has all input columns; ``size`` is the row count."""

    rows: DataFrame
    size: int

    @classmethod
    def of(cls, docs: DataFrame) -> Self:
        """Drop null ids and deduplicate by ``doc_id``, keeping a row whose text sorts last."""
        return cls(*deduplicate_by_id(docs, "doc_id", prefer=F.desc("text")))

    @property
    def texts(self) -> DataFrame:
        """A projection of ``doc_id``, cast to long, and non-null ``text``."""
        return self.rows.select(
            F.col("doc_id").cast("long"), text_or_empty("text").alias("text")
        )

    def count_bytes(self) -> int:
        return self.rows.agg(total(F.octet_length("text"))).first()[0]

    def with_facts(self, lookup_df: DataFrame) -> tuple[DataFrame, Column]:
        """Left-join ``lookup_df`` on id; return the result and the struct column of its values."""
        name = unique_column_name(self.rows, "facts")
        nested = lookup_df.select(
            "doc_id", F.struct(*lookup_df.drop("doc_id").columns).alias(name)
        )
        return self.rows.join(nested, "doc_id", "left"), F.col(name)


def deduplicate_by_id(
    df: DataFrame, id_column: str, *, prefer: Column
) -> tuple[DataFrame, int]:
    """Return the first row per non-null id, ordered by ``prefer``, and the resulting row count.

    Ties are broken by a hash of the whole row, so recomputation and task retries are deterministic.
    The duplicate check reads only the ids, so a table without duplicates is never shuffled.
    """
    df = df.filter(F.col(id_column).isNotNull())
    num_rows, num_ids = df.agg(F.count("*"), F.count_distinct(id_column)).first()
    if num_rows > num_ids:
        rank_col = unique_column_name(df, "place")
        row_hash = F.xxhash64(F.to_json(F.struct(*quoted_columns(df))))
        row_number = F.row_number().over(
            Window.partitionBy(id_column).orderBy(prefer, row_hash)
        )
        df = (
            df.withColumn(rank_col, row_number)
            .filter(F.col(rank_col) == 1)
            .drop(rank_col)
        )
    return df, num_ids


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, *key: str, how: str = "inner"
) -> DataFrame:
    """Join a lookup table with one row per key, broadcasting it if small, else salting hot keys."""
    return build_lookup(lookup_df, *key).attach_to(df, how)


def build_lookup(lookup_df: DataFrame, *key: str) -> Lookup:
    return Lookup(lookup_df, key, max_broadcast_bytes=MAX_BROADCAST_BYTES)


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing null with "" and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def quoted_columns(df: DataFrame) -> list[Column]:
    """Return all columns in order, quoted to support names containing dots or backticks."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def partition_count(total_size: float, partition_size: int) -> int:
    """Return the number of partitions needed to hold ``total_size``, with a minimum of one."""
    return max(1, -int(-total_size // partition_size))


def hash_partition_id(num_partitions: int | Column, *key: Column | str) -> Column:
    """Hash keys evenly into partition ids that are deterministic across task retries."""
    return F.pmod(F.xxhash64(*key), F.lit(num_partitions))
