"""Dashboard metrics in long format: ``panel``, ``series``, ``point`` and ``amount``."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bricktape.cleaning.lineage import DEMO_DATA, get_recorded_totals
from bricktape.domain import REIT_SECTOR
from bricktape.functions.columns import ColumnOrName, as_column
from bricktape.functions.stats import percent
from bricktape.plans import indexes, market
from bricktape.plans.property_market import monthly_volume, volume_and_price_aggregates

CAPTION_PANEL = "caption"


def build_panels(
    companies: DataFrame,
    bars: DataFrame,
    returns: DataFrame,
    sales: DataFrame,
    load_meta: DataFrame,
) -> DataFrame:
    """Build all six panels. The result stays distributed, as one panel has a row per REIT bar."""
    borough_stats = (
        sales.groupBy("borough")
        .agg(*volume_and_price_aggregates())
        .withColumnRenamed("avg_psf", "psf")
    )
    index_comparison = indexes.stocks_vs_property(bars, companies, sales)
    sector_returns = market.sector_mean_returns(returns, companies)
    kpis = _build_kpi_panel(companies, bars, sales, load_meta)
    panels = [
        _to_panel("kpi", kpis, F.lit(""), *kpis.columns),
        _build_stock_index_panel(
            market.filter_by_sectors(bars, companies, REIT_SECTOR)
        ),
        _to_panel("psf_by_borough", borough_stats, "borough", "psf", "sales"),
        _to_panel("monthly_volume", monthly_volume(sales), "month", "sales"),
        _to_panel(
            "reit_vs_property",
            index_comparison,
            "month",
            "reit_index",
            "property_index",
        ),
        _to_panel(
            "sector_returns",
            sector_returns,
            "sector",
            "avg_daily_return_pct",
            "tickers",
        ),
    ]
    return reduce(DataFrame.unionByName, panels)


def build_caption(bars: DataFrame, load_meta: DataFrame) -> DataFrame:
    """Return one row with the dashboard's date range and whether it shows demo data.

    Demo data can look exactly like real data, so the flag relies only on the recorded lineage.
    """
    is_demo = (
        get_recorded_totals(load_meta)
        .select(F.col("data_source") == DEMO_DATA)
        .scalar()
    )
    trade_date = F.col("trade_date")
    date_range = bars.agg(
        F.min(trade_date).alias("first_date"), F.max(trade_date).alias("last_date")
    )
    return date_range.withColumns({"panel": F.lit(CAPTION_PANEL), "is_demo": is_demo})


def _build_kpi_panel(
    companies: DataFrame, bars: DataFrame, sales: DataFrame, load_meta: DataFrame
) -> DataFrame:
    """Compute the KPIs. Dropped rows aren't in the tables, so their count comes from lineage."""
    dropped_rows = F.coalesce("recorded.dropped_rows", F.lit(0))
    source_rows = F.coalesce("recorded.source_rows", F.col("valid") + dropped_rows)
    return (
        sales.agg(F.count("*").alias("valid"))
        .withColumn(
            "recorded", get_recorded_totals(load_meta).select(F.struct("*")).scalar()
        )
        .select(
            companies.agg(F.count("*")).scalar().alias("tickers"),
            bars.agg(F.count_distinct("trade_date")).scalar().alias("days"),
            "valid",
            dropped_rows.alias("junk"),
            F.coalesce(percent(dropped_rows, source_rows), F.lit(0.0)).alias(
                "pct_junk"
            ),
        )
    )


def _build_stock_index_panel(bars: DataFrame) -> DataFrame:
    return market.index_and_volume_ratio(bars).select(
        F.lit("reit_index").alias("panel"),
        F.col("ticker").alias("series"),
        F.col("trade_date").cast("string").alias("point"),
        F.col("close_index").alias("amount"),
    )


def _to_panel(
    panel_name: str, metrics: DataFrame, point_col: ColumnOrName, *series_cols: str
) -> DataFrame:
    amounts = [F.col(column).cast("double") for column in series_cols]
    wide_df = metrics.select(
        F.lit(panel_name).alias("panel"), as_column(point_col).alias("point"), *amounts
    )
    long_df = wide_df.unpivot(["panel", "point"], list(series_cols), "series", "amount")
    return long_df.select("panel", "series", "point", "amount")
