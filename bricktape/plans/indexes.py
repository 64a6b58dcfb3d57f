"""Monthly price indexes for measuring whether real estate stocks track property prices.

Date is the only dimension shared by stocks and sales, so both are first aggregated by month.
All window functions here run over the monthly aggregates rather than the source rows.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bricktape.domain import REIT_SECTOR
from bricktape.functions.dates import year_month
from bricktape.functions.real_estate import (
    is_house,
    is_office,
    price_per_sqft,
    sale_month,
)
from bricktape.functions.series import index_to_first, relative_change
from bricktape.functions.stats import SUMMATION_TOLERANCE, pearson
from bricktape.plans.market import filter_by_sectors
from bricktape.plans.property_market import volume_and_price_aggregates
from bricktape.schemas import PROPERTY_SALES

# Maps each property index column to its label in the correlation report.
PROPERTY_SERIES = {
    "property_index_all": "all sales",
    "property_index_clean": "quality flags removed",
}


def align_indexes(*monthly_dfs: DataFrame) -> DataFrame:
    """Rebase monthly series to 100 and keep only the months present in all of them.

    Each input has a ``month`` column and one column per series. Each series uses its own first
    month as the base period, even if that month is later dropped.
    """
    series_names = [
        name for df in monthly_dfs for name in df.columns if name != "month"
    ]
    unpivoted_df = reduce(
        DataFrame.unionByName,
        (df.unpivot("month", None, "series", "level") for df in monthly_dfs),
    )
    index = index_to_first("level", Window.partitionBy("series").orderBy("month"))
    pivot_columns = [
        F.max(F.when(F.col("series") == name, F.col("index"))).alias(name)
        for name in series_names
    ]
    indexed_df = unpivoted_df.dropna(subset="level").withColumn("index", index)
    return indexed_df.groupBy("month").agg(*pivot_columns).dropna()


def stocks_vs_property(
    bars: DataFrame, companies: DataFrame, sales: DataFrame, sector: str = REIT_SECTOR
) -> DataFrame:
    """Index the sector's mean close and the mean price per square foot, and compute their gap."""
    monthly_psf_df = sales.groupBy(sale_month()).agg(
        F.avg(price_per_sqft()).alias("property_index")
    )
    indexes = align_indexes(
        _sector_monthly_mean_close(bars, companies, sector), monthly_psf_df
    )
    return indexes.withColumn("gap", F.col("property_index") - F.col("reit_index"))


def stocks_vs_cleaned_property(
    bars: DataFrame,
    companies: DataFrame,
    checked_sales: DataFrame,
    sector: str = REIT_SECTOR,
) -> DataFrame:
    """Compare the sector index to the property index, with and without ``flagged`` sales."""
    monthly_psf_df = checked_sales.groupBy(sale_month()).agg(
        F.avg(price_per_sqft()).alias("property_index_all"),
        F.avg(F.when(~F.col("flagged"), price_per_sqft())).alias(
            "property_index_clean"
        ),
    )
    return align_indexes(
        _sector_monthly_mean_close(bars, companies, sector), monthly_psf_df
    )


def change_correlation(
    indexes: DataFrame, labels: Mapping[str, str] = PROPERTY_SERIES
) -> DataFrame:
    """Correlate month-over-month changes in each property index with those in the stock index.

    Uses changes rather than levels to avoid spurious correlation between trending series.
    """
    labelled_columns = [F.col(name).alias(label) for name, label in labels.items()]
    series_window = Window.partitionBy("property_series").orderBy("month")
    return (
        indexes.unpivot(
            ["month", "reit_index"],
            labelled_columns,
            "property_series",
            "property_index",
        )
        .withColumn("stock_change", relative_change("reit_index", series_window))
        .withColumn("property_change", relative_change("property_index", series_window))
        .dropna(subset="stock_change")
        .groupBy("property_series")
        .agg(
            F.count("*").alias("monthly_changes"),
            pearson("stock_change", "property_change", SUMMATION_TOLERANCE).alias(
                "correlation"
            ),
        )
    )


def segment_index(checked_sales: DataFrame) -> DataFrame:
    """Compute monthly indexes for offices, houses and other property, excluding flagged sales."""
    segment = F.when(is_office(), "office").when(is_house(), "house").otherwise("other")
    segment_window = Window.partitionBy("segment").orderBy("month")
    return (
        checked_sales.filter(~F.col("flagged"))
        .groupBy(segment.alias("segment"), sale_month())
        .agg(*volume_and_price_aggregates())
        .withColumn("price_index", index_to_first("avg_psf", segment_window))
    )


def duplicate_effect(records: DataFrame) -> DataFrame:
    """Compute the property index from valid export records, before and after deduplication."""
    per_sale_df = records.groupBy(*PROPERTY_SALES.key).agg(
        F.count("*").alias("copies"),
        F.sum(price_per_sqft()).alias("summed_psf"),
        F.min_by(price_per_sqft(), "sale_id").alias("first_psf"),
    )
    per_month_df = per_sale_df.groupBy(sale_month()).agg(
        F.count("*").alias("sales"),
        F.sum(F.col("copies") - 1).alias("duplicates"),
        (F.sum("summed_psf") / F.sum("copies")).alias("level_with"),
        F.avg("first_psf").alias("level_without"),
    )
    month_window = Window.orderBy("month")
    return per_month_df.select(
        "month",
        "sales",
        "duplicates",
        index_to_first("level_with", month_window).alias("index_with_duplicates"),
        index_to_first("level_without", month_window).alias("index_without_duplicates"),
    )


def _sector_monthly_mean_close(
    bars: DataFrame, companies: DataFrame, sector: str
) -> DataFrame:
    by_month = filter_by_sectors(bars, companies, sector).groupBy(
        year_month("trade_date").alias("month")
    )
    return by_month.agg(F.avg("close_price").alias("reit_index"))
