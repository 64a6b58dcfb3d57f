"""Duplicate detection, deduplication and upserts. All key comparisons are null-safe."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bricktape.operators.joins import null_safe_join


def keep_first(
    df: DataFrame, key: Sequence[str], order_col: str, *, whole_rows: bool = False
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the lowest ``order_col``.

    ``order_col`` must be non-null, and rows that tie on it within a key must be exact duplicates.
    Partial aggregation collapses hot keys before the shuffle, and unused columns are pruned.
    Callers that need every column can set ``whole_rows``, which carries ``order_col`` once per
    row instead of once per column.
    """
    value_cols = [name for name in df.columns if name not in key]
    if whole_rows:
        first_rows = df.groupBy(*key).agg(
            F.min_by(F.struct(*value_cols), order_col).alias("_first")
        )
        return first_rows.select(*key, "_first.*").select(*df.columns)
    first_values = [F.min_by(name, order_col).alias(name) for name in value_cols]
    return df.groupBy(*key).agg(*first_values).select(*df.columns)


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their row count in ``copies``."""
    return (
        df.groupBy(*key).agg(F.count("*").alias("copies")).filter(F.col("copies") > 1)
    )


def anti_join(df: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``other``. Tolerates hot keys in ``other``."""
    return null_safe_join(df, other.select(*key).distinct(), key, "left_anti")


def upsert(target: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert by key, adding an ``outcome`` of ``inserted``, ``replaced`` or ``kept``.

    Keys must be unique within each input.
    """
    combined_df = target.withColumn("_new", F.lit(False)).unionByName(
        updates.withColumn("_new", F.lit(True))
    )
    latest_values = [
        F.max_by(name, "_new").alias(name) for name in target.columns if name not in key
    ]
    outcome = (
        F.when(F.min("_new"), "inserted")
        .when(F.max("_new"), "replaced")
        .otherwise("kept")
    )
    merged_df = combined_df.groupBy(*key).agg(*latest_values, outcome.alias("outcome"))
    return merged_df.select(*target.columns, "outcome")
