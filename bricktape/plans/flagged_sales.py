"""Analyses of sales flagged as price-per-square-foot outliers.

``checked_sales`` contains every sale, with ``flagged`` set by the outlier check.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bricktape.functions.real_estate import price_per_sqft
from bricktape.functions.stats import percent
from bricktape.operators.dedupe import find_duplicate_keys
from bricktape.operators.joins import Lookup
from bricktape.quality.sales import PEER_GROUP

# Columns a reviewer needs to assess a sale's price.
REVIEW_COLUMNS = (
    "borough",
    "neighborhood",
    "building_class_category",
    "sale_price",
    "gross_sqft",
    "sale_date",
    "block",
    "lot",
)


def build_review_queue(checked_sales: DataFrame, top_n: int = 25) -> DataFrame:
    """Return the flagged sales with the highest price per square foot."""
    return (
        checked_sales.filter("flagged")
        .select("sale_id", price_per_sqft().alias("price_per_sqft"), *REVIEW_COLUMNS)
        .orderBy(F.desc("price_per_sqft"), "sale_id")
        .limit(top_n)
    )


def most_flagged_classes(
    checked_sales: DataFrame, top_n: int = 10, min_sales: int = 100
) -> DataFrame:
    """Return the building classes with the highest percentage of flagged sales."""
    return (
        checked_sales.groupBy("building_class_category")
        .agg(F.count("*").alias("sales"), F.count_if("flagged").alias("flagged"))
        .filter(F.col("sales") >= min_sales)
        .withColumn("flagged_pct", percent("flagged", "sales"))
        .orderBy(F.desc("flagged_pct"), F.asc_nulls_last("building_class_category"))
        .limit(top_n)
    )


def summarise_flags_by_side(checked_sales: DataFrame) -> DataFrame:
    """Count flagged sales below and above the peer mean, and those sharing another sale's price.

    The same price on several lots in one borough on one day indicates a portfolio deal.
    """
    flagged_sales = checked_sales.filter("flagged")
    peer_means = checked_sales.groupBy(*PEER_GROUP).agg(
        F.avg(price_per_sqft()).alias("peer_psf")
    )
    deal_key = ["borough", "sale_date", "sale_price"]
    duplicate_keys = find_duplicate_keys(checked_sales, deal_key)
    side = F.when(price_per_sqft() > F.col("peer_psf"), "too expensive").otherwise(
        "too cheap"
    )
    return (
        Lookup(peer_means, PEER_GROUP)
        .attach_to(flagged_sales)
        .groupBy(side.alias("side"), *deal_key)
        .agg(F.count("*").alias("flags"))
        .join(duplicate_keys, deal_key, "left")
        .groupBy("side")
        .agg(
            F.sum("flags").alias("flagged"),
            F.sum(F.nvl2("copies", "flags", F.lit(0))).alias(
                "same_price_on_other_lots"
            ),
        )
    )
