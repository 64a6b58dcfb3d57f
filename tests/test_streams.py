"""Test that streams match batch results for out-of-order input files, across a crash and restart."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from bricktape.dataset import Dataset
from bricktape.plain_sql import get_query_sql
from bricktape.quality.sales import FENCE_INPUT_COLUMNS
from bricktape.schemas import PRICE_FILES, SALES_FEED, WATCHLIST
from bricktape.storage.keyed import KeyedTable
from bricktape.streaming import feed, prices, queries
from tests import made_up
from tests.compare import assert_matches_sql

SOURCES = made_up.make_edge_case_sources()


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def land(spark, tmp_path):
    """Write a third of a source's rows to a new file and return a stream over all its files."""

    def write_chunk(spec, chunk_index):
        path = tmp_path / f"{spec.name}.parquet" / f"{chunk_index}.parquet"
        made_up.write_table(path, spec, SOURCES[spec.name][chunk_index::3])
        return Dataset(spark, str(tmp_path)).stream(spec, files_per_batch=1)

    return write_chunk


@pytest.fixture
def run_with_a_crash(land, monkeypatch):
    """Stream three files; the second micro-batch crashes after its upsert, so it is applied twice."""
    original_upsert = KeyedTable.upsert

    def upsert_and_crash(table, changes):
        original_upsert(table, changes)
        raise InterruptedError

    def run(spec, start_stream):
        start_stream(land(spec, 0)).awaitTermination()
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(KeyedTable, "upsert", upsert_and_crash)
            start_stream(land(spec, 1)).awaitTermination()
        start_stream(land(spec, 2)).awaitTermination()

    return run


def test_feed_ingest(spark, run_with_a_crash, output, awkward_dir):
    run_with_a_crash(SALES_FEED, lambda stream_df: feed.start_ingest(stream_df, output))

    result_df = feed.read_sales(spark, output)
    assert_matches_sql(
        result_df, get_query_sql(queries.stream_feed_ingest), awkward_dir
    )
    counts_df = KeyedTable(spark, output, feed.BATCH_COUNTS).read()
    assert counts_df.agg(F.count("*"), F.sum("received")).first() == (
        3,
        len(SOURCES["sales_feed"]),
    )


@pytest.mark.parametrize(
    ("start", "read", "query"),
    [
        (
            feed.start_monthly_sales,
            feed.read_monthly_sales,
            queries.stream_monthly_sales,
        ),
        (
            feed.start_quality_monitor,
            feed.read_daily_counts,
            queries.stream_feed_quality_monitor,
        ),
    ],
)
def test_feed_summaries(
    spark, run_with_a_crash, output, awkward_dir, start, read, query
):
    run_with_a_crash(SALES_FEED, lambda stream_df: start(stream_df, output))

    assert_matches_sql(read(spark, output), get_query_sql(query), awkward_dir)


def test_latest_returns(spark, run_with_a_crash, output, awkward_dir):
    watchlist_df = Dataset(spark, awkward_dir).source(WATCHLIST)
    run_with_a_crash(
        PRICE_FILES,
        lambda stream_df: prices.start_latest_returns_stream(
            stream_df, watchlist_df, output
        ),
    )

    result_df = prices.read_latest_returns(spark, output)
    assert_matches_sql(
        result_df, get_query_sql(queries.stream_latest_returns), awkward_dir
    )


def test_price_flags_reuse_initial_outlier_fences_across_restarts(
    spark, land, output, awkward_dir
):
    sales_df = Dataset(spark, awkward_dir).stored_sales(*FENCE_INPUT_COLUMNS)
    for chunk_index, reference_df in enumerate(
        [sales_df, sales_df.limit(0), sales_df.limit(0)]
    ):
        feed.start_price_flags_stream(
            land(SALES_FEED, chunk_index), reference_df, output
        ).awaitTermination()

    result_df = feed.read_price_flags(spark, output)
    assert not result_df.isEmpty()
    assert_matches_sql(
        result_df, get_query_sql(queries.stream_feed_psf_flags), awkward_dir
    )
