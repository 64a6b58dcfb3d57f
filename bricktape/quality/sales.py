"""Data quality checks for property sales and their load metadata."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bricktape.cleaning.lineage import get_recorded_totals
from bricktape.domain import BOROUGHS, MIN_SALE_PRICE
from bricktape.functions.columns import any_null, is_true
from bricktape.functions.dates import year_month
from bricktape.functions.real_estate import price_per_sqft
from bricktape.operators.joins import Lookup
from bricktape.operators.outliers import fence_side, compute_tukey_fences

EARLIEST_YEAR_BUILT = 1800
MIN_BOROUGH_SHARE = 0.20

# Price outliers are detected per borough and building class using Tukey's outer fences.
# Fences are only computed for groups with at least MIN_PEERS sales.
PEER_GROUP = ("borough", "building_class_category")
IQR_MULTIPLIER = 3.0
MIN_PEERS = 30
FENCE_INPUT_COLUMNS = (*PEER_GROUP, "sale_price", "gross_sqft")


def lacks_required_field() -> Column:
    return any_null(
        ["borough", "block", "lot", "sale_date", "sale_price", "gross_sqft"]
    )


def invalid_value_conditions(min_price: float = MIN_SALE_PRICE) -> dict[str, Column]:
    """Return named conditions that flag invalid values. Each evaluates to false for nulls."""
    return {
        "bad_borough": is_true(~F.col("borough").isin(*BOROUGHS.values())),
        "bad_price": is_true(F.col("sale_price") < min_price),
        "bad_footage": is_true(F.col("gross_sqft") <= 0),
    }


def has_implausible_year(min_year: int = EARLIEST_YEAR_BUILT) -> Column:
    """Check whether ``year_built`` is null, before ``min_year``, or after the sale year."""
    return ~is_true(F.col("year_built").between(min_year, F.year("sale_date")))


def log_psf() -> Column:
    """Price per square foot on the scale where too cheap and too expensive are symmetric."""
    return F.log10(price_per_sqft())


def compute_peer_fences(
    sales: DataFrame, iqr_multiplier: float = IQR_MULTIPLIER, min_peers: int = MIN_PEERS
) -> Lookup:
    """Compute Tukey fences on ``log_psf`` for each peer group with at least ``min_peers`` sales.

    ``sales`` is scanned several times, so it should be materialized or checkpointed.
    """
    sales_with_group = sales.dropna(subset=list(PEER_GROUP))
    fences = compute_tukey_fences(
        sales_with_group,
        PEER_GROUP,
        log_psf(),
        reach=iqr_multiplier,
        min_peers=min_peers,
    )
    return Lookup(fences.drop("q1", "q3"), PEER_GROUP)


def with_price_flags(sales: DataFrame, fences: Lookup | None = None) -> DataFrame:
    """Add ``flagged``, true when the price per square foot is an outlier in its peer group."""
    sales_with_fences = (fences or compute_peer_fences(sales)).attach_to(sales, "left")
    return sales_with_fences.select(
        *sales.columns, fence_side(log_psf()).isNotNull().alias("flagged")
    )


def find_price_outliers(sales: DataFrame, fences: Lookup) -> DataFrame:
    """Return outlier sales with their ``psf``, outlier ``side`` and fences in dollars."""
    return (
        fences.attach_to(sales)
        .select(
            *sales.columns,
            price_per_sqft().alias("psf"),
            fence_side(log_psf()).alias("side"),
            F.pow(10.0, "low_fence").alias("low_psf"),
            F.pow(10.0, "high_fence").alias("high_psf"),
            "peers",
        )
        .filter(F.col("side").isNotNull())
    )


def borough_coverage(
    source_counts: DataFrame, sales: DataFrame, min_share: float = MIN_BOROUGH_SHARE
) -> DataFrame:
    """Compute each borough's retained share of ``source_rows``, failing below ``min_share``."""
    retained_counts = sales.groupBy("borough").agg(F.count("*").alias("kept_rows"))
    return (
        source_counts.join(retained_counts, "borough", "left")
        .fillna(0, "kept_rows")
        .withColumn("share", F.try_divide("kept_rows", "source_rows"))
        .withColumn("failed", is_true(F.col("share") < min_share))
    )


def reconcile_lineage(load_meta: DataFrame, sales: DataFrame) -> DataFrame:
    """Return one row of recorded and loaded counts, marked ``failed`` if they don't reconcile."""
    source_rows = F.col("source_rows")
    dropped_rows = F.col("dropped_rows")
    kept_rows = F.col("kept_rows")
    failed = (
        source_rows.isNull()
        | (source_rows - dropped_rows != kept_rows)
        | (kept_rows != F.col("loaded_rows"))
    )
    return (
        sales.agg(F.count("*").alias("loaded_rows"))
        .withColumn(
            "recorded", get_recorded_totals(load_meta).select(F.struct("*")).scalar()
        )
        .select("recorded.*", "loaded_rows")
        .drop("data_source")
        .withColumn("failed", is_true(failed))
    )


def month_coverage(prices: DataFrame, sales: DataFrame) -> DataFrame:
    """Return each ``month`` in prices or sales; ``side`` names its only source, or null if both."""
    price_months = prices.select(
        year_month("trade_date").alias("month"), F.lit("prices only").alias("side")
    )
    sale_months = sales.select(
        year_month("sale_date").alias("month"), F.lit("sales only").alias("side")
    )
    only_side = F.when(F.count("*") == 1, F.max("side"))
    months = price_months.distinct().unionByName(sale_months.distinct())
    return months.groupBy("month").agg(only_side.alias("side"))
