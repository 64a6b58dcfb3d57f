"""Lineage metadata for a sales load, stored as key-value rows.

The published table only contains rows that passed cleaning, so the source and dropped row counts
must be stored alongside it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bricktape.cleaning.sales import EXPORT_AMOUNT_COLUMNS, cleaning_count_exprs
from bricktape.domain import MIN_SALE_PRICE
from bricktape.functions.columns import total
from bricktape.functions.parsing import parse_unsigned_int

REAL_DATA = "real"
DEMO_DATA = "demo"
UNKNOWN_DATA = "unknown"

_BOROUGH_KEY_PREFIX = "source_rows."
_MAX_COUNT_DIGITS = 15


def profile_export(
    export_rows: DataFrame, min_price: float = MIN_SALE_PRICE
) -> DataFrame:
    """Return cleaning counts and amount parse failures per borough (at most six rows)."""
    parse_failure_counts = [
        (F.count(f"{name}_text") - F.count(name)).alias(f"{name}_lost")
        for name in EXPORT_AMOUNT_COLUMNS.values()
    ]
    return export_rows.groupBy("borough").agg(
        *cleaning_count_exprs(min_price), *parse_failure_counts
    )


def build_lineage_record(
    profile: DataFrame, sales: DataFrame, data_source: str = REAL_DATA
) -> DataFrame:
    """Build the lineage rows for ``sales`` from the profile of their source export."""
    source_count = total("received")
    valid_count = total("usable")
    kept_count = F.col("kept")
    totals = (
        profile.agg(source_count.alias("source"), valid_count.alias("usable"))
        .withColumn("kept", sales.agg(F.count("*")).scalar())
        .select(
            F.lit(data_source).alias("data_source"),
            F.col("source").cast("string").alias("source_rows"),
            kept_count.cast("string").alias("kept_rows"),
            (F.col("source") - kept_count).cast("string").alias("dropped_rows"),
            (F.col("usable") - kept_count).cast("string").alias("duplicate_rows"),
        )
        .unpivot([], None, "meta_key", "meta_value")
    )
    borough_counts = profile.dropna(subset="borough").select(
        F.concat(F.lit(_BOROUGH_KEY_PREFIX), "borough").alias("meta_key"),
        F.col("received").cast("string").alias("meta_value"),
    )
    return totals.unionByName(borough_counts)


def get_recorded_totals(load_meta: DataFrame) -> DataFrame:
    """Return the recorded ``data_source`` and row counts as one row; non-digit counts are null."""
    counts = [
        parse_unsigned_int(_get_meta_value(key), _MAX_COUNT_DIGITS).alias(key)
        for key in ("source_rows", "dropped_rows", "kept_rows")
    ]
    data_source = F.coalesce(_get_meta_value("data_source"), F.lit(UNKNOWN_DATA))
    return load_meta.agg(data_source.alias("data_source"), *counts)


def get_recorded_borough_counts(load_meta: DataFrame) -> DataFrame:
    """Return the recorded ``source_rows`` count for each ``borough``."""
    key = F.col("meta_key")
    return load_meta.filter(key.startswith(_BOROUGH_KEY_PREFIX)).select(
        F.substr(key, F.lit(len(_BOROUGH_KEY_PREFIX) + 1)).alias("borough"),
        parse_unsigned_int("meta_value", _MAX_COUNT_DIGITS).alias("source_rows"),
    )


def _get_meta_value(key: str) -> Column:
    return F.max(F.when(F.col("meta_key") == key, F.col("meta_value")))
