"""Test the CLI against synthetic CSV and JSON source files."""

import json
import shlex
from datetime import date

import pandas as pd
import pytest

from bricktape import cli, schemas
from bricktape.jobs.dashboard import read_caption
from bricktape.jobs.feed import read_live_sales
from bricktape.jobs.staging import get_staged_snapshot
from bricktape.quality.history import QualityHistory
from bricktape.sources.delivered import PRICE_FILE_HEADER
from bricktape.streaming.feed import read_sales
from tests import made_up
from tests.compare import assert_same_rows


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``~`` to a temp directory with source files in ``~/in``."""
    tables = {
        name: pd.DataFrame(rows) for name, rows in made_up.make_valid_sources().items()
    }
    source_dir = tmp_path / "in"
    for subdir in ("price_files", "sales_feed"):
        (source_dir / subdir).mkdir(parents=True)
    for name, file_rows in tables["price_files"].groupby("file_name"):
        prices = file_rows[list(PRICE_FILE_HEADER.values())]
        prices.to_csv(
            source_dir / "price_files" / name,
            header=list(PRICE_FILE_HEADER),
            index=False,
        )
    tables["company_export"].to_csv(
        source_dir / "company_export.csv",
        header=["No", "Symbol", "Name", "Sector", "Market Cap"],
    )
    sales = tables["rolling_sales"].drop(columns="row_id")
    sales.rename(columns=lambda name: name.upper().replace("_", " ")).to_csv(
        source_dir / "rolling_sales.csv"
    )
    (source_dir / "watchlist.csv").write_text(
        "ticker,is_city_hq,manual_name,manual_sector,manual_market_cap\nAAA,1,,,\nBBB,0,,,\n"
    )
    page = [
        made_up.make_feed_record(n, f"2017-09-0{day}")
        for n, day in enumerate([1, 5, 5])
    ]
    (source_dir / "sales_feed" / "page.json").write_text(json.dumps(page, default=str))
    return lambda command_line: cli.main(
        shlex.split(command_line.replace("~", str(tmp_path)))
    )


def test_jobs_run_individually_end_to_end(spark, run, tmp_path, capsys):
    commands = [
        "ingest-prices --source ~/in/price_files --watchlist ~/in/watchlist.csv --staging ~/staging"
        " --end 2017-03-08",
        "ingest-companies --source ~/in/company_export.csv --watchlist ~/in/watchlist.csv"
        " --staging ~/staging --strict",
        "ingest-sales --source ~/in/rolling_sales.csv --staging ~/staging --data-source demo",
        "derive-returns --staging ~/staging",
        "publish --staging ~/staging --warehouse ~/warehouse",
        "quality --warehouse ~/warehouse --history ~ --min-peers 35",
        "dashboard --warehouse ~/warehouse --output ~/dashboard",
        "query monthly_sales_volume --data ~ --output ~/volume --format json",
        "query latest_scorecard --data ~ --rows 1",
        "sql --data ~ 'SELECT data_source, (SELECT count(*) FROM analysis_ready_sales)"
        " FROM dq_runs'",
    ]
    assert [run(command) for command in commands] == [0] * len(commands)

    caption = read_caption(spark, str(tmp_path / "dashboard"))
    assert_same_rows(caption, [(date(2017, 3, 1), date(2017, 3, 8), True)])
    assert_same_rows(
        spark.read.json(str(tmp_path / "volume")), [(519.5, "2017-03", 40)]
    )
    report = (tmp_path / "reports" / "scorecard-run-1.md").read_text()
    assert "16 passed" in report
    assert "35 or more peers" in report
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|cross.period_alignment|1|PASS|" in stdout
    assert "|demo|40|" in stdout


def test_reload_preserves_history_and_failed_check_sets_exit_code(spark, run, tmp_path):
    assert run("refresh --source ~/in --output ~/out") == 0
    with (tmp_path / "in" / "price_files" / "aaa.us.txt").open("a") as price_file:
        price_file.write("2017-03-13,50,50,50,50,100,0\n")
    assert run("refresh --source ~/in --output ~/out") == cli.CHECK_FAILED

    runs = QualityHistory(spark, str(tmp_path / "out")).runs()
    assert_same_rows(runs.select("run_id", "checks_failed"), [(1, 0), (2, 1)])
    caption = read_caption(spark, str(tmp_path / "out" / "dashboard"))
    assert_same_rows(caption, [(date(2017, 3, 1), date(2017, 3, 13), False)])


def test_guardrail_violations_and_errors_have_distinct_exit_codes(run):
    stage_command = "refresh --source ~/in --output ~/out --stage ingest_property_sales"
    assert run(f"{stage_command} --strict") == cli.GUARDRAIL_STOPPED
    assert run("publish --staging ~/nowhere --warehouse ~/out") == cli.CRASHED


def test_feed_loads_in_batch_and_streaming_modes(spark, run, tmp_path):
    assert run("feed --source ~/in/sales_feed --output ~/live --since 2017-09-02") == 0
    assert read_live_sales(spark, str(tmp_path / "live")).count() == 1
    assert run("feed --source ~/in/sales_feed --output ~/live --full") == 0
    assert read_live_sales(spark, str(tmp_path / "live")).count() == 3
    assert run("stream feed-ingest --data ~/in --output ~/streamed") == 0
    assert read_sales(spark, str(tmp_path / "streamed")).count() == 2


@pytest.mark.parametrize(
    ("command", "source", "text", "table", "rows"),
    [
        ("ingest-sales", "rolling_sales", "ELMVALE", schemas.PROPERTY_SALES, 40),
        (
            "ingest-companies --watchlist ~/in/watchlist.csv",
            "company_export",
            "Alder Estates",
            schemas.COMPANIES,
            2,
        ),
    ],
)
def test_quoted_newline_in_csv_requires_multiline_option(
    spark, run, tmp_path, command, source, text, table, rows
):
    path = tmp_path / "in" / f"{source}.csv"
    path.write_text(path.read_text().replace(text, '"two\nlines"', 1))
    command_line = f"{command} --source {path} --staging ~/staging"
    assert run(command_line) == cli.GUARDRAIL_STOPPED
    assert run(f"{command_line} --multiline") == 0
    staged_rows = (
        get_staged_snapshot(spark, str(tmp_path / "staging"), table)
        .read(table.name)
        .collect()
    )
    assert (
        len(staged_rows) == rows
        and sum("two\nlines" in tuple(row) for row in staged_rows) == 1
    )


def test_feed_reads_multiline_json(spark, run, tmp_path):
    page_path = tmp_path / "in" / "sales_feed" / "page.json"
    page_path.write_text(json.dumps(json.loads(page_path.read_text()), indent=2))
    assert run("feed --source ~/in/sales_feed --output ~/live --multiline") == 0
    assert run("stream feed-ingest --data ~/in --output ~/streamed --multiline") == 0
    assert read_live_sales(spark, str(tmp_path / "live")).count() == 2
    assert read_sales(spark, str(tmp_path / "streamed")).count() == 2


def test_refresh_accepts_custom_rules_and_thresholds(run, tmp_path):
    (tmp_path / "rules.toml").write_text(
        '["sales.cheap"]\ntable = "property_sales"\ndimension = "validity"\nseverity = "critical"\n'
        'description = "no dear sales"\n'
        'failing_sql = "SELECT sale_id AS record_key, 1 AS flagged_value FROM {property_sales}"\n'
    )
    command_line = (
        "refresh --source ~/in --output ~/out --rules ~/rules.toml --min-peers 35"
    )
    assert run(command_line) == cli.CHECK_FAILED
    report = (tmp_path / "out" / "reports" / "scorecard-run-1.md").read_text()
    assert "| FAIL | `sales.cheap`" in report and "35 or more peers" in report


def test_source_queries_accept_date_window_and_min_price(run, capsys):
    assert (
        run("query ticker_trading_days --data ~/in --start 2017-03-04 --end 2017-03-06")
        == 0
    )
    assert (
        run("sql --data ~/in --min-price 533000 'SELECT count(*) FROM property_sales'")
        == 0
    )
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|AAA|3|2017-03-04|2017-03-06|" in stdout and "|7|" in stdout


def test_superseded_versions_are_listed(run, capsys):
    for _ in range(2):
        run("refresh --source ~/in --output ~/out --stage ingest_companies")
    assert run("unused --data ~/out") == 0
    unused_paths = capsys.readouterr().out.split()
    assert len(unused_paths) == 2 and all("/v1-" in path for path in unused_paths)
