"""Streaming queries over the live sales feed.

Sales arrive months late and duplicates later still, and none may be lost or double-counted. These
streams therefore use no watermark, and their results don't depend on feed order or batching.
Deduplication uses aggregations, which combine a batch's duplicates before the shuffle; a streaming
``dropDuplicates`` would send every copy of a heavily duplicated record to one task.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bricktape.cleaning.sales import cleaning_count_exprs, is_valid_sale, parse_feed
from bricktape.domain import MIN_SALE_PRICE
from bricktape.functions.dates import to_utc_date
from bricktape.functions.real_estate import sale_month
from bricktape.operators.dedupe import keep_first
from bricktape.operators.joins import Lookup
from bricktape.plans.property_market import volume_and_price_aggregates
from bricktape.quality.sales import PEER_GROUP, compute_peer_fences, find_price_outliers
from bricktape.schemas import LIVE_SALES, TableSpec
from bricktape.session import run_concurrently
from bricktape.storage import files
from bricktape.storage.keyed import KeyedTable
from bricktape.storage.snapshots import Snapshot
from bricktape.streaming.runner import start_foreach_batch

_DROP_COUNTS = dict.fromkeys(
    [
        "received",
        "price_missing",
        "price_zero",
        "price_nominal",
        "footage_missing_or_zero",
        "kept",
    ],
    "bigint",
)

STREAMED_SALES = replace(
    LIVE_SALES, columns=LIVE_SALES.columns | {"record_id": "bigint"}
)
BATCH_COUNTS = TableSpec(
    "batch_counts", {"batch_id": "bigint"} | _DROP_COUNTS, key=("batch_id",)
)
DAILY_COUNTS = TableSpec(
    "daily_counts", {"arrival_day": "date"} | _DROP_COUNTS, key=("arrival_day",)
)
MONTHLY_SALES = TableSpec(
    "monthly_sales",
    {
        "month": "string",
        "borough": "string",
        "sales": "bigint",
        "avg_psf": "double",
        "batch_id": "bigint",
    },
    key=("month", "borough"),
)
PRICE_FLAGS = TableSpec(
    "price_flags",
    {
        "record_id": "bigint",
        "borough": "string",
        "building_class_category": "string",
        "sale_date": "date",
        "psf": "double",
        "side": "string",
    },
    key=("record_id",),
)


def start_ingest(
    feed: DataFrame,
    output: str,
    every: str | None = None,
    *,
    min_price: float = MIN_SALE_PRICE,
) -> StreamingQuery:
    """Deduplicate sales by lowest record id and count each batch's dropped records by reason.

    The upsert resolves conflicts between records, so this stream is stateless.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        valid_sales = batch_df.filter(is_valid_sale(min_price)).select(
            *STREAMED_SALES.columns
        )
        deduplicated = keep_first(valid_sales, STREAMED_SALES.key, "record_id")
        counts = batch_df.agg(
            F.lit(batch_id).alias("batch_id"), *cleaning_count_exprs(min_price)
        )
        sales_table = KeyedTable(spark, output, STREAMED_SALES, lowest_wins="record_id")
        run_concurrently(
            spark,
            lambda: sales_table.upsert(deduplicated),
            lambda: KeyedTable(spark, output, BATCH_COUNTS).upsert(
                _rename_usable_to_kept(counts)
            ),
        )

    return start_foreach_batch(parse_feed(feed), process_batch, output, every)


def read_sales(spark: SparkSession, output: str) -> DataFrame:
    return KeyedTable(spark, output, STREAMED_SALES).read()


def start_monthly_sales(
    feed: DataFrame,
    output: str,
    every: str | None = None,
    *,
    min_price: float = MIN_SALE_PRICE,
) -> StreamingQuery:
    """Maintain the distinct sale count and average price per square foot by month and borough.

    The state store holds every sale seen. A batch's timestamp is unchanged on replay, so a sale is
    new if and only if all its occurrences share one timestamp.
    """

    def process_batch(new_sales: DataFrame, batch_id: int) -> None:
        table = KeyedTable(new_sales.sparkSession, output, MONTHLY_SALES)
        increments = new_sales.groupBy(sale_month(), "borough").agg(
            *volume_and_price_aggregates()
        )
        table.upsert(_accumulate_totals(table.read(), increments, batch_id))

    valid_sales = parse_feed(feed).filter(is_valid_sale(min_price))
    timestamped_sales = valid_sales.withColumn("seen_at", F.current_timestamp())
    is_new = F.min("seen_at") == F.max("seen_at")
    sales = timestamped_sales.groupBy(*LIVE_SALES.key).agg(is_new.alias("is_new"))
    return start_foreach_batch(sales.filter("is_new"), process_batch, output, every)


def read_monthly_sales(spark: SparkSession, output: str) -> DataFrame:
    return KeyedTable(spark, output, MONTHLY_SALES).read().drop("batch_id")


def start_quality_monitor(
    feed: DataFrame,
    output: str,
    every: str | None = None,
    *,
    min_price: float = MIN_SALE_PRICE,
) -> StreamingQuery:
    """Maintain counts of records received, dropped (by reason) and kept for each arrival day."""

    def process_batch(updated_counts: DataFrame, _batch_id: int) -> None:
        KeyedTable(updated_counts.sparkSession, output, DAILY_COUNTS).upsert(
            updated_counts
        )

    by_day = parse_feed(feed).groupBy(to_utc_date("arrived_at").alias("arrival_day"))
    return start_foreach_batch(
        _rename_usable_to_kept(by_day.agg(*cleaning_count_exprs(min_price))),
        process_batch,
        output,
        every,
    )


def read_daily_counts(spark: SparkSession, output: str) -> DataFrame:
    return KeyedTable(spark, output, DAILY_COUNTS).read()


def start_price_flags_stream(
    feed: DataFrame,
    export_sales: DataFrame,
    output: str,
    every: str | None = None,
    *,
    min_price: float = MIN_SALE_PRICE,
) -> StreamingQuery:
    """Add each price outlier to a review queue once, using the export's peer-group fences."""

    def process_batch(flags: DataFrame, _batch_id: int) -> None:
        KeyedTable(flags.sparkSession, output, PRICE_FLAGS).upsert(flags.distinct())

    valid_sales = parse_feed(feed).filter(is_valid_sale(min_price))
    outliers = find_price_outliers(
        valid_sales, _load_or_create_fences(export_sales, output)
    )
    return start_foreach_batch(
        PRICE_FLAGS.conform(outliers), process_batch, output, every
    )


def read_price_flags(spark: SparkSession, output: str) -> DataFrame:
    return KeyedTable(spark, output, PRICE_FLAGS).read()


def _accumulate_totals(
    existing: DataFrame, increments: DataFrame, batch_id: int
) -> DataFrame:
    """Return updated totals, skipping those that already include the batch (for idempotency)."""
    is_current_batch = F.col("batch_id") == batch_id
    return (
        existing.unionByName(increments.withColumn("batch_id", F.lit(batch_id)))
        .groupBy(*MONTHLY_SALES.key)
        .agg(
            F.sum("sales").alias("sales"),
            (F.sum(F.col("sales") * F.col("avg_psf")) / F.sum("sales")).alias(
                "avg_psf"
            ),
            F.max("batch_id").alias("batch_id"),
            F.count_if(is_current_batch).alias("times_counted"),
        )
        .filter(F.col("times_counted") == 1)
    )


def _rename_usable_to_kept(counts: DataFrame) -> DataFrame:
    return counts.withColumnRenamed("usable", "kept")


def _load_or_create_fences(export_sales: DataFrame, output: str) -> Lookup:
    """Return the outlier fences, saved on first start so that restarts use the same bounds."""
    snapshot = Snapshot.current(export_sales.sparkSession, files.join(output, "fences"))
    if snapshot.tables:
        return Lookup(snapshot.read("fences"), PEER_GROUP)
    fences = compute_peer_fences(export_sales)
    snapshot.publish({"fences": snapshot.draft("fences", fences.facts)})
    return fences
