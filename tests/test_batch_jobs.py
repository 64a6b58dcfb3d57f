import logging
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from bricktape import schemas
from bricktape.dataset import Dataset, PublishedDataset, open_dataset
from bricktape.domain import DateWindow
from bricktape.jobs import quality, refresh, staging
from bricktape.jobs.dashboard import build_dashboard, read_caption, read_panels
from bricktape.jobs.options import DEFAULT_OPTIONS, LoadOptions
from bricktape.jobs.publish import (
    publish,
    read_published_tables,
    summarize_tables,
    upsert_meta,
)
from bricktape.layout import OutputFolder
from bricktape.named_queries import NAMED_QUERIES
from bricktape.plain_sql import get_query_sql
from bricktape.quality.catalog import price_outlier_check
from bricktape.quality.guardrails import GuardrailError
from bricktape.quality.history import QualityHistory
from bricktape.storage.snapshots import Snapshot
from tests import made_up
from tests.compare import assert_matches_sql, assert_same_rows, connect

STRICT_OPTIONS = LoadOptions(strict=True, min_bars_per_ticker=1, min_sales=1)


@pytest.fixture
def stage(spark, tmp_path):
    """Return a function that runs a table's staging job on a source directory."""
    jobs = {
        "daily_prices": (staging.ingest_prices, schemas.PRICE_FILES, schemas.WATCHLIST),
        "companies": (
            staging.ingest_companies,
            schemas.COMPANY_EXPORT,
            schemas.WATCHLIST,
        ),
        "property_sales": (staging.ingest_sales, schemas.ROLLING_SALES),
    }

    def run_staging_job(table, data_dir, options=DEFAULT_OPTIONS):
        job, *sources = jobs[table]
        job(*map(Dataset(spark, data_dir).source, sources), str(tmp_path), options)
        return Snapshot.current(spark, str(tmp_path / table))

    return run_staging_job


@pytest.fixture(scope="module")
def sound_tables(spark, sound_dir):
    return Dataset(spark, sound_dir).stored_tables()


@pytest.mark.parametrize(
    ("table", "complaints"),
    [
        (
            "daily_prices",
            ["no file: 2", "NOFILE, aaa", "empty window: 1", "repeated_lines"],
        ),
        ("companies", ["no metadata: 8", "repeated in the export: 1"]),
        ("property_sales", ["known borough and date"]),
    ],
)
def test_strict_mode_fails_without_changing_the_staged_table(
    spark, stage, sound_dir, awkward_dir, table, complaints
):
    before = stage(table, sound_dir, STRICT_OPTIONS)
    with pytest.raises(GuardrailError) as exc_info:
        stage(table, awkward_dir, STRICT_OPTIONS)
    assert [
        message for message in complaints if message not in str(exc_info.value)
    ] == []
    assert Snapshot.current(spark, before.root) == before


@pytest.mark.parametrize(
    ("table", "floor"), [("daily_prices", 400), ("property_sales", 20_000)]
)
def test_strict_mode_fails_on_truncated_input(stage, sound_dir, table, floor):
    with pytest.raises(GuardrailError, match=f"short of the {floor} expected"):
        stage(table, sound_dir, LoadOptions(strict=True))


def test_lenient_mode_reports_missing_data_and_continues(stage, awkward_dir, caplog):
    with caplog.at_level(logging.INFO, "bricktape"):
        notes = stage("daily_prices", awkward_dir).read(staging.TICKER_NOTES_TABLE)
    assert_same_rows(
        notes, [("EARLY", "empty window"), ("NOFILE", "no file"), ("aaa", "no file")]
    )
    assert "tickers differ in their number of trading days" in caplog.text
    assert "close_not_positive" in caplog.text

    notes = stage("companies", awkward_dir).read(staging.TICKER_NOTES_TABLE)
    manual_tickers = notes.filter("note = 'added by hand'").select("ticker")
    assert_same_rows(manual_tickers, [("EEE",), ("HHH",), ("NOFILE",)])


def test_rerun_overwrites_the_staged_table_using_new_options(stage, sound_dir):
    window = DateWindow(date(2017, 3, 2), date(2017, 3, 4))
    options = replace(STRICT_OPTIONS, window=window, min_price=535_000)
    assert stage("property_sales", sound_dir).read("property_sales").count() == 40
    assert (
        stage("property_sales", sound_dir, options).read("property_sales").count() == 5
    )
    assert stage("daily_prices", sound_dir, options).read("daily_prices").count() == 6


@pytest.mark.parametrize(
    ("keep", "complaint"),
    [("true", "2 tickers don't have exactly one null"), ("false", "0 rows")],
)
def test_derive_returns_fails_on_null_close_or_empty_input(
    spark, tmp_path, sound_tables, keep, complaint
):
    close = F.when(F.dayofmonth("trade_date") != 5, F.col("close_price"))
    bars = sound_tables["daily_prices"].withColumn("close_price", close).filter(keep)
    snapshot = staging.get_staged_snapshot(spark, str(tmp_path), schemas.DAILY_PRICES)
    snapshot.publish({"daily_prices": snapshot.draft("daily_prices", bars)})
    with pytest.raises(GuardrailError, match=complaint):
        staging.derive_returns(spark, str(tmp_path))


def test_failed_publish_leaves_published_tables_unchanged(
    spark, tmp_path, sound_tables
):
    warehouse = str(tmp_path)
    rows_written = publish(spark, sound_tables, warehouse)
    before = summarize_tables(read_published_tables(spark, warehouse)).collect()

    companies = sound_tables["companies"]
    sales = sound_tables["property_sales"]
    duplicate_id = F.lit(1).cast("bigint")
    invalid_cases = {
        r"no parent row: \['BBB'\]": {"companies": companies.filter("ticker = 'AAA'")},
        "40 rows repeat a key": {"property_sales": sales.union(sales)},
        r"39 rows repeat a key \(sale_id": {
            "property_sales": sales.withColumn("sale_id", duplicate_id)
        },
        "published returns: 20 of 20": {
            "daily_returns": sound_tables["daily_returns"].limit(0)
        },
        "lot is string": {"property_sales": sales.withColumn("lot", F.lit("1"))},
    }
    for error_pattern, overrides in invalid_cases.items():
        with pytest.raises(GuardrailError, match=error_pattern):
            publish(spark, sound_tables | overrides, warehouse)
    with pytest.raises(GuardrailError, match="1 of 3 rows were lost"):
        publish(spark, sound_tables, warehouse, expected_rows={"companies": 3})
    assert_same_rows(summarize_tables(read_published_tables(spark, warehouse)), before)

    assert publish(spark, sound_tables, warehouse) == rows_written
    assert_same_rows(summarize_tables(read_published_tables(spark, warehouse)), before)


def test_dashboard_reads_provenance_and_dropped_row_counts_from_lineage(
    spark, tmp_path, sound_tables
):
    output = OutputFolder(str(tmp_path))
    publish(spark, sound_tables, output.warehouse)
    meta_rows = [
        ("data_source", "demo"),
        ("source_rows", "160"),
        ("dropped_rows", "120"),
    ]
    upsert_meta(
        spark.createDataFrame(meta_rows, schemas.LOAD_META.ddl), output.warehouse
    )

    build_dashboard(spark, output.warehouse, output.dashboard)

    caption = read_caption(spark, output.dashboard)
    assert_same_rows(caption, [(date(2017, 3, 1), date(2017, 3, 10), True)])
    drop_metrics = (
        read_panels(spark, output.dashboard)
        .filter("series LIKE '%junk'")
        .select("series", "amount")
    )
    assert_same_rows(drop_metrics, [("junk", 120.0), ("pct_junk", 75.0)])


def test_guardrail_violation_stops_downstream_stages(spark, tmp_path, awkward_dir):
    with pytest.raises(GuardrailError):
        refresh.Refresh(spark, awkward_dir, str(tmp_path), STRICT_OPTIONS).run_all()
    assert [path.name for path in tmp_path.glob("*/*/")] == ["daily_prices"]


@pytest.fixture(scope="module")
def restarted(spark, tmp_path_factory, awkward_dir):
    """Resume a refresh interrupted before publishing and again just after saving its quality run."""
    output = str(tmp_path_factory.mktemp("restarted"))

    def interrupt(*_):
        raise InterruptedError

    for module, function_name in (
        (refresh, "publish_staged"),
        (quality, "write_report"),
    ):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(module, function_name, interrupt)
            refresh.Refresh(spark, awkward_dir, output).run_all()
    return output, refresh.Refresh(spark, awkward_dir, output).run_all()


def test_restarted_refresh_skips_completed_stages_and_quality_run(
    spark, restarted, awkward_dir
):
    output, result = restarted
    expected = (
        connect(awkward_dir)
        .sql(get_query_sql(NAMED_QUERIES["full_refresh"]))
        .fetchall()
    )
    assert result.rows_written == {stage: rows for _, stage, rows in expected}
    assert "prices.ohlc_consistent" in result.failed_checks
    assert QualityHistory(spark, output).runs().count() == 1
    assert (
        staging.get_staged_snapshot(
            spark, OutputFolder(output).staging, schemas.DAILY_PRICES
        ).version
        == 1
    )
    assert Snapshot.current(spark, OutputFolder(output).warehouse).version == 1


def test_refresh_distributes_each_check_across_tasks(
    spark, sound_dir, sound_tables, tmp_path, set_conf
):
    output = str(tmp_path)
    sales_spec = schemas.PROPERTY_SALES
    publish(spark, sound_tables, OutputFolder(output).warehouse)
    set_conf("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    checks = [
        made_up.make_task_id_check(sales_spec.name, "sale_id", name)
        for name in sales_spec.key
    ]
    refresh.Refresh(spark, sound_dir, output, checks=checks).run_stage("quality_run")
    exceptions = QualityHistory(spark, output).exceptions()
    task_distribution = exceptions.groupBy("check_id").agg(
        F.count("*"), F.count_distinct("flagged_value") > 2
    )
    assert_same_rows(
        task_distribution, [(check.check_id, 40, True) for check in checks]
    )


@pytest.mark.parametrize(
    "name",
    ["flagged_move_triage", "psf_review_queue", "reit_vs_cleaned_property_index"],
)
def test_queries_on_warehouse_and_stored_flags_match_reference_sql(
    spark, restarted, awkward_dir, name
):
    output, query = restarted[0], NAMED_QUERIES[name]
    assert isinstance(open_dataset(spark, output), PublishedDataset)
    assert_matches_sql(query(spark, output), get_query_sql(query), awkward_dir)


def test_restart_reruns_stages_whose_sources_changed(spark, tmp_path):
    sources = made_up.make_valid_sources()
    output = OutputFolder(str(tmp_path / "out"))
    source_dir = made_up.write_sources(tmp_path / "in", **sources | {"price_files": []})
    with pytest.raises(GuardrailError, match="daily_returns: 0 rows"):
        refresh.Refresh(spark, source_dir, output.root).run_all()

    prices_path = tmp_path / "in" / "price_files.parquet"
    made_up.write_table(prices_path, schemas.PRICE_FILES, sources["price_files"])
    result = refresh.Refresh(spark, source_dir, output.root).run_all()

    expected = sorted(
        connect(source_dir).sql(get_query_sql(NAMED_QUERIES["full_refresh"])).fetchall()
    )
    assert list(result.rows_written.items()) == [
        (stage, rows) for _, stage, rows in expected
    ]
    specs = (schemas.DAILY_PRICES, schemas.COMPANIES, schemas.PROPERTY_SALES)
    assert [
        staging.get_staged_snapshot(spark, output.staging, spec).version
        for spec in specs
    ] == [2, 1, 1]


def test_quality_flags_apply_only_to_the_evaluated_load(spark, tmp_path, sound_tables):
    output = OutputFolder(str(tmp_path))
    history = QualityHistory(spark, str(tmp_path))
    sqft_with_outlier = F.when(F.col("lot") == 20, 6.0).otherwise(F.col("gross_sqft"))
    sales = sound_tables["property_sales"].withColumn("gross_sqft", sqft_with_outlier)
    renumbered_sales = sales.filter("sale_id > 3").withColumn(
        "sale_id", F.col("sale_id") - 3
    )

    def get_excluded_lots(ready_sales) -> set[int]:
        return set(range(3, 40)) - {sale.lot for sale in ready_sales.collect()}

    publish(spark, sound_tables | {"property_sales": sales}, output.warehouse)
    assert (
        get_excluded_lots(NAMED_QUERIES["analysis_ready_sales"](spark, output.root))
        == set()
    )
    quality.run_quality(output.warehouse, history, checks=[price_outlier_check()])
    assert get_excluded_lots(spark.table("analysis_ready_sales")) == {20}

    publish(
        spark, sound_tables | {"property_sales": renumbered_sales}, output.warehouse
    )
    assert NAMED_QUERIES["psf_review_queue"](spark, output.root).isEmpty()
    quality.run_quality(output.warehouse, history, checks=[price_outlier_check()])
    assert NAMED_QUERIES["psf_review_queue"](spark, output.root).count() == 1
    assert get_excluded_lots(spark.table("analysis_ready_sales")) == {20}
    assert spark.table("analysis_ready_sales").count() == 36
