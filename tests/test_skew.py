"""Test data skew: a hot key holds a third of the rows, but no task may shuffle-read half that many.

The queries run in a separate process with Spark event logging enabled. Automatic broadcast joins
and partition coalescing are disabled to mimic a cluster processing large tables.
"""

import json
from collections import defaultdict
from concurrent.futures import ProcessPoolExecutor
from datetime import date, timedelta
from functools import partial
from multiprocessing import get_context
from pathlib import Path

import pytest

from bricktape.models import pricing
from bricktape.named_queries import NAMED_QUERIES
from bricktape.operators.joins import Lookup
from bricktape.session import build_session
from tests import made_up

HOT_ROWS = 30_000
FILES_PER_TABLE = 6

QUERIES = [
    "check_psf_outliers",
    "check_return_outliers",
    "check_ticker_in_companies",
    "cumulative_return_rank",
    "flagged_move_causes",
    "parcel_resales",
    "row_count_reconciliation",
    "stream_feed_ingest",
    "stream_feed_psf_flags",
    "stream_latest_returns",
    "stream_monthly_sales",
]
# This model's effect tables grow with the data, so it is tested with broadcasting disabled.
NO_BROADCAST_QUERY = "sale_price_model"

SPARK_CONF = {
    "spark.eventLog.enabled": "true",
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.files.minPartitionNum": str(FILES_PER_TABLE),
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
}


def make_skewed_sources() -> dict[str, list[dict]]:
    """Generate sources skewed by parcel, peer group, line, gain, event, symbol and feed record."""
    ids = range(HOT_ROWS)
    hot_sales = [made_up.make_export_row(sale_price=str(400_000 + 10 * n)) for n in ids]
    other_sales = [
        made_up.make_export_row(block=100 + n, building_class_category=str(n % 50))
        for n in ids
    ]

    closes = [10.0, 10.1, 9.9, 10.2, 10.0, 9.8, 10.1, 10.0, 20.0]
    days = [date(2017, 1, 1) + timedelta(n) for n in range(len(closes))]
    jump_bars = [
        made_up.make_price_line("JUMP", day, close) for day, close in zip(days, closes)
    ]
    flat_bars = [made_up.make_price_line(f"T{n}", days[-1], 5.0) for n in ids]

    duplicate_record = made_up.make_feed_record(
        -1, "2017-09-01", sale_price="90,000,000"
    )
    feed_records = [
        made_up.make_feed_record(n, "2017-09-01", sale_price=str(500_000 + n))
        for n in ids
    ]
    return {
        "rolling_sales": made_up.add_row_numbers(
            hot_sales + other_sales + hot_sales[:1] * HOT_ROWS, "row_id"
        ),
        "price_files": made_up.add_row_numbers(
            jump_bars + flat_bars + jump_bars[:1] * HOT_ROWS, "line_id"
        ),
        "watchlist": [{"ticker": "JUMP"}, *({"ticker": f"T{n}"} for n in ids)],
        "company_export": made_up.add_row_numbers(
            [{"symbol": "JUMP"}] * HOT_ROWS, "row_id"
        ),
        "market_events": [
            {"event_date": days[-1], "ticker": "JUMP", "what": str(n)} for n in ids
        ],
        "sales_feed": feed_records + [duplicate_record] * HOT_ROWS,
    }


def run_logged(data_dir: str, log_dir: str) -> None:
    spark = build_session("local[4]", SPARK_CONF | {"spark.eventLog.dir": log_dir})
    for name in [*QUERIES, NO_BROADCAST_QUERY]:
        if name == NO_BROADCAST_QUERY:
            pricing.Lookup = partial(Lookup, max_broadcast_bytes=0)
        spark.sparkContext.setLocalProperty("query", name)
        NAMED_QUERIES[name](spark, data_dir).write.format("noop").mode("append").save()
    spark.stop()


@pytest.fixture(scope="module")
def shuffle_reads(tmp_path_factory) -> dict[str, list[int]]:
    """Return the per-task shuffle read record counts for each query."""
    data_dir = tmp_path_factory.mktemp("skewed")
    log_dir = tmp_path_factory.mktemp("events")
    tables = make_skewed_sources()
    for spec in (spec for spec in made_up.SOURCES if spec.name in tables):
        for part in range(FILES_PER_TABLE):
            path = Path(data_dir, f"{spec.name}.parquet", f"{part}.parquet")
            made_up.write_table(path, spec, tables[spec.name][part::FILES_PER_TABLE])
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        pool.submit(run_logged, str(data_dir), str(log_dir)).result()

    query_by_stage = {}
    reads_by_query = defaultdict(list)
    for event in map(
        json.loads, next(log_dir.glob("local-*")).read_text().splitlines()
    ):
        if event["Event"] == "SparkListenerJobStart":
            query_by_stage |= dict.fromkeys(
                event["Stage IDs"], event["Properties"]["query"]
            )
        elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
            records_read = event["Task Metrics"]["Shuffle Read Metrics"][
                "Total Records Read"
            ]
            reads_by_query[query_by_stage[event["Stage ID"]]].append(records_read)
    return reads_by_query


@pytest.mark.parametrize("name", [*QUERIES, NO_BROADCAST_QUERY])
def test_hot_key_does_not_skew_shuffle_reads(shuffle_reads, name):
    assert 0 < max(shuffle_reads[name]) < HOT_ROWS / 2
