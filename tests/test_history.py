import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from bricktape.quality import trends
from bricktape.quality.catalog import PRICE_OUTLIERS, RETURN_OUTLIERS
from bricktape.quality.flags import ANALYSIS_READY_VIEW, create_analysis_ready_view
from bricktape.quality.framework import WARNING, Findings, RowRule, TableCheck
from bricktape.quality.history import QualityHistory
from bricktape.quality.queries import quality_scorecard_report
from bricktape.quality.report import write_report
from bricktape.schemas import DQ_EXCEPTIONS, DQ_RUNS
from tests.compare import assert_same_rows, get_physical_plan, select

CHECK_METADATA = {
    "check_id": PRICE_OUTLIERS,
    "table": "sales",
    "dimension": "accuracy",
    "severity": WARNING,
    "description": "cheap | dear",
}


@pytest.fixture
def history(spark, tmp_path):
    return QualityHistory(spark, str(tmp_path))


@pytest.fixture
def tables(spark):
    return {"sales": spark.range(10).toDF("sale_id")}


def make_rules_flagging(*sale_ids):
    fails = F.col("sale_id").isin(*sale_ids)
    return [
        RowRule(
            **CHECK_METADATA,
            fails=fails,
            key=F.col("sale_id"),
            value=F.lit("odd\nprice"),
        )
    ]


def run_failing_after_exceptions_write(history, tables, condition):
    """Start a run that fails after writing its exceptions."""

    def inspect(inputs):
        population = history.spark.range(1).select(
            F.raise_error("stopped").cast("bigint")
        )
        return Findings(
            inputs["sales"].filter(condition), F.col("sale_id"), F.lit(""), population
        )

    with pytest.raises(Exception, match="stopped"):
        history.record_run(tables, [TableCheck(**CHECK_METADATA, inspect=inspect)])


def test_record_run_appends_header_results_and_exceptions(history, tables):
    history.record_run(tables, make_rules_flagging(1, 2))
    run = history.record_run(tables, make_rules_flagging(99), data_source="demo")

    headers = history.runs().drop("run_at")
    assert_same_rows(headers, [(1, "unknown", 1, 0, 1, 0), (2, "demo", 1, 1, 0, 0)])
    assert history.runs().first().run_at.endswith("+00:00")
    assert_same_rows(
        history.results().select("run_id", "pass_rate"), [(1, 0.8), (2, 1.0)]
    )
    assert_same_rows(
        history.exceptions().select("run_id", "record_key"), [(1, "1"), (1, "2")]
    )
    assert history.finished_run(2) == run


@pytest.mark.parametrize(
    ("where", "left_behind"), [("true", [(2, 0, 10, True)]), ("false", [])]
)
def test_aborted_run_is_hidden_and_its_id_is_not_reused(
    history, tables, where, left_behind
):
    history.record_run(tables, make_rules_flagging(1))
    run_failing_after_exceptions_write(history, tables, where)

    assert history.finished_run(2) is None
    assert history.of_latest_run(DQ_RUNS).first().run_id == 1
    unfinished = trends.find_unfinished_runs(
        history.runs(), history.results(), history.exceptions()
    )
    assert_same_rows(unfinished, left_behind)
    assert history.record_run(tables, make_rules_flagging(1)).run_id == 3


def test_existing_history_is_extended_without_copying(
    spark, tmp_path, tables, awkward_dir
):
    base_history = QualityHistory(spark, awkward_dir)
    history = QualityHistory(spark, str(tmp_path), base_history)
    assert history.record_run(tables, make_rules_flagging(1)).run_id == 15
    assert_same_rows(
        history.exceptions().filter("run_id < 15"), base_history.exceptions()
    )
    assert history.runs().count() == base_history.runs().count() + 1
    assert {path.name for path in tmp_path.glob("*/*")} == {"run_id=15"}


def test_reading_or_appending_a_run_prunes_other_partitions(history, tables, tmp_path):
    for sale_id in range(3):
        history.record_run(tables, make_rules_flagging(sale_id))
    plan = get_physical_plan(history.exceptions().filter("run_id = 2"))
    assert re.search(r"PartitionFilters: .*run_id#\d+L = 2", plan)

    # Corrupt the earlier runs' files so that any attempt to read them fails.
    for path in tmp_path.glob("*/run_id=[12]/*.parquet"):
        path.write_text("not Parquet")
    assert history.record_run(tables, make_rules_flagging(7)).run_id == 4
    assert_same_rows(
        history.of_latest_run(DQ_EXCEPTIONS).select("record_key"), [("7",)]
    )
    assert "Run 4" in Path(write_report(history, str(tmp_path))).read_text()


def test_view_excludes_only_rows_flagged_by_latest_finished_run(spark, history, tables):
    def get_excluded_ids():
        visible_rows = spark.sql(f"SELECT sale_id FROM {ANALYSIS_READY_VIEW}").collect()
        return set(range(10)) - {row.sale_id for row in visible_rows}

    create_analysis_ready_view(tables["sales"], history)
    assert get_excluded_ids() == set()
    history.record_run(tables, make_rules_flagging(1, 2))
    assert get_excluded_ids() == {1, 2}
    history.record_run(tables, make_rules_flagging(2, 3))
    run_failing_after_exceptions_write(history, tables, "true")
    assert get_excluded_ids() == {2, 3}


def test_report_includes_run_summary_checks_and_five_samples(history, tables, tmp_path):
    assert "No quality run" in Path(write_report(history, str(tmp_path))).read_text()
    history.record_run(tables, make_rules_flagging(*range(7)), data_source="real")

    report = Path(write_report(history, str(tmp_path))).read_text()

    assert "on real data. Of 1 checks, **0 passed, 1 warned and 0 failed**" in report
    assert "| accuracy | 1 | 30.00% | 1 |" in report
    assert (
        rf"| WARN | `{PRICE_OUTLIERS}` | cheap \| dear | 10 | 7 | 30.00% | 100.00% |"
        in report
    )
    assert f"### `{PRICE_OUTLIERS}`: 7 flagged" in report
    assert report.endswith(
        "".join(f"- `{sale_id}`: odd price\n" for sale_id in range(5))
    )


@pytest.mark.parametrize(
    ("check_id", "pattern"),
    [
        (RETURN_OUTLIERS, "moved +1.00%%, robust z -%d.0"),
        (PRICE_OUTLIERS, "by factor %d.00"),
    ],
)
def test_report_lists_most_extreme_outliers_first(
    history, tables, tmp_path, check_id, pattern
):
    value = F.format_string(pattern, F.col("sale_id") * 7 % 12)
    metadata = CHECK_METADATA | {"check_id": check_id}
    history.record_run(
        tables,
        [RowRule(**metadata, fails=F.lit(True), key=F.col("sale_id"), value=value)],
    )
    report = Path(write_report(history, str(tmp_path))).read_text()
    assert re.findall(r"^- `(\d)`", report, re.MULTILINE) == list("53816")


def test_report_from_stored_history_covers_latest_finished_run(spark, data_dir):
    lines = [
        row.line for row in sorted(quality_scorecard_report(spark, data_dir).collect())
    ]
    run_filter = "WHERE run_id = (SELECT max(run_id) FROM dq_runs)"
    for result in select(data_dir, f"FROM dq_results {run_filter}").itertuples():
        prefix = f"| {result.status} | `{result.check_id}`"
        assert sum(line.startswith(prefix) for line in lines) == 1
    flagged_counts = (
        select(data_dir, f"FROM dq_exceptions {run_filter}").groupby("check_id").size()
    )
    assert (
        sum(line.startswith("- `") for line in lines)
        == flagged_counts.clip(upper=5).sum()
    )
