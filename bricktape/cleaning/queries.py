"""Named queries that audit the sources in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bricktape.cleaning import audit
from bricktape.cleaning.companies import NO_METADATA_NOTE, build_metadata_notes
from bricktape.cleaning.sales import (
    EXPORT_AMOUNT_COLUMNS,
    FEED_AMOUNT_COLUMNS,
    parse_feed,
)
from bricktape.dataset import open_dataset
from bricktape.schemas import COMPANY_EXPORT, ROLLING_SALES, SALES_FEED, WATCHLIST


def price_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price file's line count and date range, overall and in the analysis window."""
    dataset = open_dataset(spark, data_dir)
    profile = audit.profile_price_files(dataset.price_lines, dataset.window)
    return profile.drop("close_missing", "close_not_positive")


def missing_watchlist_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return watchlist tickers that have no prices in the window, or lack a name or sector."""
    dataset = open_dataset(spark, data_dir)
    watchlist = dataset.source(WATCHLIST)
    profile = audit.profile_price_files(dataset.price_lines, dataset.window)
    missing_prices = audit.find_tickers_without_prices(profile, watchlist)
    notes = build_metadata_notes(dataset.source(COMPANY_EXPORT), watchlist)
    problems = missing_prices.unionByName(
        notes.filter(F.col("note") == NO_METADATA_NOTE)
    )
    return problems.withColumnRenamed("note", "problem")


def returns_warm_up_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each ticker's warm-up bars, where the return or a moving average is still null."""
    return audit.profile_warm_up(open_dataset(spark, data_dir).returns)


def sales_coercion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the amounts in the export and the feed that can't be parsed as numbers."""
    dataset = open_dataset(spark, data_dir)
    export_counts = audit.count_coercion_failures(
        dataset.export_rows, EXPORT_AMOUNT_COLUMNS
    )
    feed_counts = audit.count_coercion_failures(
        parse_feed(dataset.source(SALES_FEED)), FEED_AMOUNT_COLUMNS
    )
    return _prepend_label(
        export_counts, "source_table", ROLLING_SALES.name
    ).unionByName(_prepend_label(feed_counts, "source_table", SALES_FEED.name))


def sales_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the export rows that fail the market sale filter, by drop reason."""
    dataset = open_dataset(spark, data_dir)
    return audit.summarize_drop_reasons(dataset.export_rows, dataset.min_price)


def row_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price and sales row counts before and after each cleaning step."""
    dataset = open_dataset(spark, data_dir)
    prices = audit.build_price_funnel(
        dataset.price_lines, dataset.source(WATCHLIST), dataset.window
    )
    sales = audit.build_sales_funnel(dataset.export_rows, dataset.min_price)
    return _prepend_label(prices, "dataset", "prices").unionByName(
        _prepend_label(sales, "dataset", "sales")
    )


def _prepend_label(df: DataFrame, column: str, label: str) -> DataFrame:
    return df.select(F.lit(label).alias(column), "*")
