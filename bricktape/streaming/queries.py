"""One-off runs of the streaming queries.

Each function streams all available input from a data directory into a new temporary directory
under the session's checkpoint directory, and returns the stored result.
"""

from pyspark.sql import DataFrame, SparkSession

from bricktape.dataset import open_dataset
from bricktape.quality.sales import FENCE_INPUT_COLUMNS
from bricktape.schemas import PRICE_FILES, SALES_FEED, WATCHLIST
from bricktape.storage.scratch import create_temp_dir
from bricktape.streaming import feed, prices


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a deduplicated sales table."""
    dataset = open_dataset(spark, data_dir)
    output = create_temp_dir(spark, "stream")
    records = dataset.stream(SALES_FEED)
    feed.start_ingest(records, output, min_price=dataset.min_price).awaitTermination()
    return feed.read_sales(spark, output)


def stream_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into sale counts and average price per square foot by month and borough."""
    dataset = open_dataset(spark, data_dir)
    output = create_temp_dir(spark, "stream")
    records = dataset.stream(SALES_FEED)
    feed.start_monthly_sales(
        records, output, min_price=dataset.min_price
    ).awaitTermination()
    return feed.read_monthly_sales(spark, output)


def stream_feed_psf_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a queue of price outliers relative to their peers in the export."""
    dataset = open_dataset(spark, data_dir)
    output = create_temp_dir(spark, "stream")
    peers = dataset.stored_sales(*FENCE_INPUT_COLUMNS)
    records = dataset.stream(SALES_FEED)
    feed.start_price_flags_stream(
        records, peers, output, min_price=dataset.min_price
    ).awaitTermination()
    return feed.read_price_flags(spark, output)


def stream_feed_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into daily counts of records received, dropped and kept."""
    dataset = open_dataset(spark, data_dir)
    output = create_temp_dir(spark, "stream")
    records = dataset.stream(SALES_FEED)
    feed.start_quality_monitor(
        records, output, min_price=dataset.min_price
    ).awaitTermination()
    return feed.read_daily_counts(spark, output)


def stream_latest_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the price lines into each ticker's latest close, return and moving averages."""
    dataset = open_dataset(spark, data_dir)
    output = create_temp_dir(spark, "stream")
    lines = dataset.stream(PRICE_FILES)
    watchlist = dataset.source(WATCHLIST)
    prices.start_latest_returns_stream(
        lines, watchlist, output, window=dataset.window
    ).awaitTermination()
    return prices.read_latest_returns(spark, output)
