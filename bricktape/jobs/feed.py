"""Incrementally load the live sales feed into a table."""

import logging
from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bricktape.cleaning.sales import cleaning_count_exprs, is_valid_sale, parse_feed
from bricktape.jobs.options import DEFAULT_OPTIONS, LoadOptions
from bricktape.jobs.staging import check_cleaning_counts
from bricktape.operators.dedupe import anti_join, keep_first
from bricktape.quality.guardrails import enforce, reconcile_row_counts
from bricktape.schemas import LIVE_SALES
from bricktape.storage.snapshots import Snapshot

log = logging.getLogger(__name__)

_HIGH_WATER_MARK_KEY = "latest_sale_date"


@dataclass(frozen=True)
class FeedLoadResult:
    """Summary of a feed load. Rows written by the load are tagged with its ``load_no``."""

    load_no: int
    since: date | None
    rows_written: int


def read_live_sales(spark: SparkSession, store_path: str) -> DataFrame:
    """Read the stored sales, including the ``load_no`` of the run that wrote each row."""
    return _read_stored_sales(Snapshot.current(spark, store_path))


def load_feed(
    feed: DataFrame,
    store_path: str,
    *,
    since: date | None = None,
    lookback_days: int = 0,
    full: bool = False,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> FeedLoadResult:
    """Fetch sales dated on or after a start date and append those not already stored.

    The start date is ``since`` if given, otherwise the high-water mark (the latest stored sale
    date) minus ``lookback_days``. It is inclusive, to pick up late-arriving sales for that day.
    Existing rows are never updated, so the load is append-only and idempotent.

    ``full`` ignores ``since`` and the high-water mark and overwrites the table from the entire
    feed, without deduplication.
    """
    snapshot = Snapshot.current(feed.sparkSession, store_path)
    load_no = snapshot.version + 1
    high_water_mark = None if full else _get_high_water_mark(snapshot)
    since = (
        None
        if full
        else since
        or high_water_mark
        and high_water_mark - timedelta(days=lookback_days)
    )

    counts, latest_date = _count_records(feed, since, options.min_price)
    check_cleaning_counts(LIVE_SALES.name, counts, strict=options.strict)
    if not counts["usable"]:
        log.info(
            "the feed has no sales from %s on; nothing is written", since or "its start"
        )
        return FeedLoadResult(load_no, since, 0)

    valid_records = fetch_feed_records(feed, since).filter(
        is_valid_sale(options.min_price)
    )
    sales = valid_records.select(*LIVE_SALES.columns, "record_id")
    if not full:
        deduplicated = keep_first(sales, LIVE_SALES.key, "record_id")
        sales = anti_join(
            deduplicated,
            _filter_since(_read_stored_sales(snapshot), since),
            LIVE_SALES.key,
        )
    output_df = sales.select(*LIVE_SALES.columns, F.lit(load_no).alias("load_no"))
    metadata = {
        _HIGH_WATER_MARK_KEY: max(
            latest_date, high_water_mark or latest_date
        ).isoformat()
    }
    draft = replace(snapshot.draft(LIVE_SALES.name, output_df), notes=metadata)
    rows_written = enforce(
        snapshot.open(draft),
        LIVE_SALES.name,
        filled=LIVE_SALES.required,
        numeric=["sale_price", "gross_sqft"],
    )
    reconcile_row_counts(
        "usable feed records to new sales",
        counts["usable"],
        rows_written,
        allow_drop=not full,
    )
    if full:
        snapshot.publish({LIVE_SALES.name: draft})
    elif rows_written:
        snapshot.append(LIVE_SALES.name, draft)
    return FeedLoadResult(load_no, since, rows_written)


def fetch_feed_records(feed: DataFrame, since: date | None) -> DataFrame:
    """Return parsed feed records dated ``since`` or later, or all records if ``since`` is None."""
    if since is None:
        return parse_feed(feed)
    # ISO dates sort lexicographically unless space-padded. Filtering on the raw string allows
    # predicate pushdown.
    raw_date = F.col("sale_date")
    candidates = feed.filter((raw_date >= since.isoformat()) | raw_date.startswith(" "))
    return _filter_since(parse_feed(candidates), since)


def _read_stored_sales(snapshot: Snapshot) -> DataFrame:
    if LIVE_SALES.name in snapshot.tables:
        return snapshot.read(LIVE_SALES.name)
    return LIVE_SALES.empty(snapshot.spark).withColumn("load_no", F.lit(0))


def _count_records(
    feed: DataFrame, since: date | None, min_price: float
) -> tuple[dict[str, int], date | None]:
    """Return cleaning counts and the latest valid sale date for records dated ``since`` or later.

    Records with an unparseable date could belong to any load, so every load counts them.
    """
    sale_date = F.col("sale_date")
    records = parse_feed(feed)
    if since:
        records = records.filter(
            F.coalesce(sale_date >= since.isoformat(), F.lit(True))
        )
    latest_date = F.max(F.when(is_valid_sale(min_price), sale_date)).alias("latest")
    counts = records.agg(*cleaning_count_exprs(min_price), latest_date).first().asDict()
    return counts, counts.pop("latest")


def _get_high_water_mark(snapshot: Snapshot) -> date | None:
    if LIVE_SALES.name not in snapshot.tables:
        return None
    if high_water_mark := snapshot.tables[LIVE_SALES.name].notes.get(
        _HIGH_WATER_MARK_KEY
    ):
        return date.fromisoformat(high_water_mark)
    return _read_stored_sales(snapshot).agg(F.max("sale_date")).first()[0]


def _filter_since(sales: DataFrame, since: date | None) -> DataFrame:
    return sales.filter(F.col("sale_date") >= since.isoformat()) if since else sales
