"""Property sales volume and price metrics by location, period and building type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bricktape.domain import ANALYSIS_WINDOW, BOROUGHS
from bricktape.functions.real_estate import (
    is_house,
    is_office,
    price_per_sqft,
    sale_month,
)
from bricktape.functions.stats import percent, percent_change
from bricktape.operators.ordering import with_lag

PARCEL_KEY = ("borough", "block", "lot")

# Cutoffs that classify year_built as a placeholder, prewar, postwar or new construction.
LAST_PLACEHOLDER_YEAR = 1800
LAST_PREWAR_YEAR = 1949
FIRST_NEW_CONSTRUCTION_YEAR = 2000


def volume_and_price_aggregates() -> list[Column]:
    """Return aggregate expressions for the sale count and mean price per square foot."""
    return [F.count("*").alias("sales"), F.avg(price_per_sqft()).alias("avg_psf")]


def borough_price_levels(
    sales: DataFrame, as_of_year: int = ANALYSIS_WINDOW.end.year
) -> DataFrame:
    """Compute mean prices and building age by borough for sales with a known ``year_built``."""
    return (
        _filter_known_year(sales)
        .groupBy("borough")
        .agg(
            *volume_and_price_aggregates(),
            F.avg("sale_price").alias("avg_price"),
            F.avg(as_of_year - F.col("year_built")).alias("avg_building_age"),
        )
    )


def monthly_volume(sales: DataFrame) -> DataFrame:
    """Compute the monthly sale count and mean price per square foot, including outliers."""
    return sales.groupBy(sale_month()).agg(*volume_and_price_aggregates())


def busiest_neighborhoods(
    sales: DataFrame, top_n: int = 15, min_sales: int = 100
) -> DataFrame:
    """Return the top neighborhoods by sale count, keyed on borough and neighborhood name."""
    return (
        sales.groupBy("borough", "neighborhood")
        .agg(*volume_and_price_aggregates())
        .filter(F.col("sales") >= min_sales)
        .orderBy(F.desc("sales"), "borough", F.asc_nulls_last("neighborhood"))
        .limit(top_n)
    )


def new_construction(
    sales: DataFrame,
    new_since: int = FIRST_NEW_CONSTRUCTION_YEAR,
    prewar_until: int = LAST_PREWAR_YEAR,
) -> DataFrame:
    """Compute each borough's new construction share and new vs. prewar price per square foot."""
    is_new = F.col("year_built") >= new_since
    is_prewar = F.col("year_built") <= prewar_until
    return (
        _filter_known_year(sales)
        .groupBy("borough")
        .agg(
            F.count("*").alias("total_sales"),
            F.count_if(is_new).alias(f"built_since_{new_since}"),
            percent(F.count_if(is_new), F.count("*")).alias("pct_new"),
            F.avg(F.when(is_new, price_per_sqft())).alias("new_psf"),
            F.avg(F.when(is_prewar, price_per_sqft())).alias("prewar_psf"),
        )
    )


def summarise_composition(sales: DataFrame) -> DataFrame:
    """Return one row with outer-borough shares (all sales, houses) and the office sale count."""
    is_outer_borough = F.col("borough") != BOROUGHS[1]
    total_count = F.count("*")
    outer_house_count = F.count_if(is_outer_borough & is_house())
    return sales.agg(
        percent(F.count_if(is_outer_borough), total_count).alias(
            "pct_outside_manhattan"
        ),
        percent(outer_house_count, total_count).alias("pct_outer_borough_1_2_family"),
        F.count_if(is_office()).alias("office_building_sales"),
    )


def multi_lot_deals(sales: DataFrame) -> DataFrame:
    """Group lots with the same block, sale date and price into deals, priced on combined area.

    The export repeats a deal's full price on each lot, inflating per-lot price per square foot.
    """
    deal_key = ["borough", "block", "sale_date", "sale_price"]
    return (
        _filter_known_parcel(sales)
        .groupBy(*deal_key)
        .agg(
            F.min("sale_id").alias("first_sale_id"),
            F.count("*").alias("lots"),
            F.sum("gross_sqft").alias("total_sqft"),
            F.avg(price_per_sqft()).alias("avg_lot_psf"),
        )
        .filter(F.col("lots") > 1)
        .withColumn("deal_psf", F.col("sale_price") / F.col("total_sqft"))
        .select(
            "first_sale_id", *deal_key, "lots", "total_sqft", "deal_psf", "avg_lot_psf"
        )
    )


def parcel_resales(sales: DataFrame) -> DataFrame:
    """Compare each sale with the previous sale of the same parcel.

    Apartment complexes can skew the parcel key, so a parcel must not be confined to one task.
    """
    lag_columns = ["sale_id", "sale_date", "sale_price", "gross_sqft"]
    parcel_sales_df = _filter_known_parcel(sales).select(*PARCEL_KEY, *lag_columns)
    lagged_df = with_lag(
        parcel_sales_df, PARCEL_KEY, ["sale_date", "sale_id"], lag_columns, "before"
    )
    return lagged_df.filter(F.col("before").isNotNull()).select(
        "sale_id",
        F.col("before.sale_id").alias("previous_sale_id"),
        *PARCEL_KEY,
        "sale_date",
        F.datediff("sale_date", "before.sale_date").alias("days_between"),
        percent_change("before.sale_price", "sale_price").alias("price_change_pct"),
        (F.col("gross_sqft") == F.col("before.gross_sqft")).alias("same_footage"),
    )


def _filter_known_year(sales: DataFrame) -> DataFrame:
    return sales.filter(F.col("year_built") > LAST_PLACEHOLDER_YEAR)


def _filter_known_parcel(sales: DataFrame) -> DataFrame:
    return sales.filter(F.col("block").isNotNull() & F.col("lot").isNotNull())
