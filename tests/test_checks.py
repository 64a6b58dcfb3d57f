"""Test the standard checks against valid tables and tables with injected defects."""

import math
from collections import Counter
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from bricktape.cleaning import prices as cleaning
from bricktape.dataset import Dataset
from bricktape.quality import prices
from bricktape.quality.catalog import (
    CheckThresholds,
    price_outlier_check,
    standard_checks,
)
from bricktape.quality.framework import (
    CRITICAL,
    WARNING,
    Findings,
    RowRule,
    TableCheck,
    evaluate_checks,
)
from bricktape.quality.queries import quality_review_queue
from bricktape.quality.rule_files import read_sql_rules
from bricktape.storage.scratch import checkpoint
from tests import made_up
from tests.compare import assert_same_rows, get_physical_plan, select

SCORE_COLUMNS = ("check_id", "rows_checked", "rows_failed", "pass_rate", "status")

# The exact exceptions each check must report for the defects injected by ``damaged``.
EXPECTED_EXCEPTIONS = {
    "prices.required_fields": [("AAA 2017-03-02", "1 of 5 fields null")],
    "prices.full_trading_calendar": [("BBB 2017-03-10", "missing")],
    "prices.ohlc_consistent": [
        (
            "AAA 2017-03-03",
            "opened at 50.00, ranged from 49.00 down to 50.00, closed at 50.00",
        )
    ],
    "prices.volume_positive": [("AAA 2017-03-04", "0")],
    "prices.unique_ticker_date": [("BBB 2017-03-09", "3 copies")],
    "prices.ticker_in_companies": [("BBB", "11 bars but no company")],
    "returns.reconcile_to_prices": [
        ("AAA 2017-03-07", "the table has 0.900000, the closes give 0.020000")
    ],
    "prices.return_outliers": [("AAA 2017-03-07", "moved +90.00%, robust z +14.6")],
    "sales.required_fields": [("1", "Brooklyn null-0 2017-03-09, $500000, 1000 sqft")],
    "sales.valid_values": [("2", "Atlantis, $501000, 1000 sqft")],
    "sales.year_built_plausible": [("3", "2018")],
    "sales.unique_natural_key": [("Brooklyn 10-3 2017-03-09", "2 copies")],
    "sales.price_per_sqft_outliers": [
        ("5", "5040.00 dollars a square foot, past the fence by factor 8.49")
    ],
    "sales.borough_coverage": [
        ("Brooklyn", "1.0% left: 4000 export rows gave 40 sales")
    ],
    "cross.period_alignment": [("2017-04", "sales only")],
    "load.lineage_reconciles": [
        ("property_sales", "lineage says 40 read, 0 dropped, 40 kept; the table has 41")
    ],
}


@pytest.fixture(scope="module")
def sound(spark, sound_dir):
    return Dataset(spark, sound_dir).stored_tables()


@pytest.fixture(scope="module")
def damaged(sound):
    def update_where(df, condition, column, value):
        return df.withColumn(
            column, F.when(F.expr(condition), value).otherwise(F.col(column))
        )

    def bar_predicate(ticker, day):
        return f"ticker = '{ticker}' AND day(trade_date) = {day}"

    bars = sound["daily_prices"].filter(f"NOT ({bar_predicate('BBB', 10)})")
    bars = update_where(bars, bar_predicate("AAA", 2), "volume", None)
    bars = update_where(bars, bar_predicate("AAA", 3), "high_price", 49.0)
    bars = update_where(bars, bar_predicate("AAA", 4), "volume", 0)
    duplicate_bar = bars.filter(bar_predicate("BBB", 9))
    returns = sound["daily_returns"].filter("ticker = 'AAA'")
    sales = update_where(sound["property_sales"], "sale_id = 1", "block", None)
    sales = update_where(sales, "sale_id = 2", "borough", "Atlantis")
    sales = update_where(sales, "sale_id = 3", "year_built", 2018)
    sales = update_where(sales, "sale_id = 5", "gross_sqft", 100.0)
    sales = update_where(
        sales, "sale_id = 6", "sale_date", F.add_months("sale_date", 1)
    )
    meta = update_where(
        sound["load_meta"], "meta_key = 'source_rows.Brooklyn'", "meta_value", "4000"
    )
    tables = {
        "companies": sound["companies"].filter("ticker <> 'BBB'"),
        "daily_prices": bars.union(duplicate_bar).union(duplicate_bar),
        "daily_returns": update_where(
            returns, bar_predicate("AAA", 7), "daily_return", 0.9
        ),
        "property_sales": sales.union(sales.filter("sale_id = 4")),
        "load_meta": meta,
    }
    return {name: checkpoint(table) for name, table in tables.items()}


@pytest.fixture(scope="module")
def found_in_damaged(damaged):
    return evaluate_checks(damaged, standard_checks()).exceptions.collect()


@pytest.fixture
def odd_rule(spark):
    return RowRule(
        check_id="numbers.even",
        table="numbers",
        dimension="validity",
        severity=CRITICAL,
        description="numbers are even",
        fails=F.col("id") % 2 == 1,
        key=F.col("id"),
        value=F.lit("odd"),
    )


def test_valid_tables_pass_all_standard_checks(sound):
    scorecard = evaluate_checks(sound, standard_checks()).scorecard()
    expected = [(check_id, 0, "PASS") for check_id in EXPECTED_EXCEPTIONS]
    assert_same_rows(scorecard.select("check_id", "rows_failed", "status"), expected)


@pytest.mark.parametrize("check_id", EXPECTED_EXCEPTIONS)
def test_each_check_detects_only_its_injected_defect(found_in_damaged, check_id):
    actual = [row[1:] for row in found_in_damaged if row.check_id == check_id]
    assert actual == EXPECTED_EXCEPTIONS[check_id]


def test_peer_group_below_minimum_size_is_skipped(damaged):
    scorecard = evaluate_checks(
        damaged, [price_outlier_check(CheckThresholds(min_peers=41))]
    ).scorecard()
    assert_same_rows(scorecard.select(*SCORE_COLUMNS[1:]), [(0, 0, 0.0, "WARN")])


def test_status_depends_on_pass_rate_threshold_and_severity(spark, odd_rule):
    rules = [
        odd_rule,
        replace(odd_rule, check_id="warned", severity=WARNING),
        replace(odd_rule, check_id="at threshold", threshold=0.5),
        replace(odd_rule, check_id="narrowed", population=F.col("id") < 1),
        replace(odd_rule, check_id="nothing checked", population=F.col("id") < 0),
        replace(odd_rule, check_id="null passes", fails=F.lit(None).cast("boolean")),
    ]
    evaluation = evaluate_checks({"numbers": spark.range(10)}, rules)
    assert get_physical_plan(evaluation.exceptions).count(") Range") == 1
    assert_same_rows(
        evaluation.scorecard().select(*SCORE_COLUMNS),
        [
            ("numbers.even", 10, 5, 0.5, "FAIL"),
            ("warned", 10, 5, 0.5, "WARN"),
            ("at threshold", 10, 5, 0.5, "PASS"),
            ("narrowed", 1, 0, 1.0, "PASS"),
            ("nothing checked", 0, 0, 0.0, "FAIL"),
            ("null passes", 10, 0, 1.0, "PASS"),
        ],
    )


def test_supports_custom_python_checks_and_sql_rule_files(spark, tmp_path):
    def find_high_outliers(tables):
        numbers = tables["numbers"]
        outliers = numbers.filter(F.col("id") > numbers.agg(F.avg("id") + 4).scalar())
        return Findings(outliers, F.col("id"), F.lit("large"))

    path = tmp_path / "rules.toml"
    path.write_text("""
        ["numbers.small"]
        table = "numbers"
        dimension = "validity"
        severity = "warning"
        threshold = 1
        description = "numbers under 4 aren't 0"
        failing_sql = "SELECT id AS record_key, 'zero' AS flagged_value FROM {numbers} WHERE id = 0"
        population_sql = "SELECT count(*) FROM {numbers} WHERE id < 4"
    """)
    outlier_check = TableCheck(
        check_id="numbers.typical",
        table="numbers",
        dimension="accuracy",
        severity=CRITICAL,
        description="numbers are near their mean",
        inspect=find_high_outliers,
    )
    tables = {"numbers": spark.range(10), "unused": spark.range(1)}
    evaluation = evaluate_checks(
        tables, [outlier_check, *read_sql_rules(spark, str(path))]
    )
    assert_same_rows(
        evaluation.exceptions,
        [("numbers.typical", "9", "large"), ("numbers.small", "0", "zero")],
    )
    assert_same_rows(
        evaluation.scorecard().select(*SCORE_COLUMNS),
        [
            ("numbers.typical", 10, 1, 0.9, "FAIL"),
            ("numbers.small", 4, 1, 0.75, "WARN"),
        ],
    )


def test_multiple_checks_do_not_cause_partition_skew(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    tables = {
        f"from_{n}": spark.range(1000).withColumn("key", F.col("id") + n)
        for n in range(4)
    }
    checks = [made_up.make_task_id_check(name, "key") for name in tables]
    exceptions = evaluate_checks(tables, checks).exceptions.collect()
    assert len(exceptions) == 4000
    assert (
        max(Counter((row.check_id, row.flagged_value) for row in exceptions).values())
        < 500
    )


def test_invalid_check_definitions_are_rejected(spark, odd_rule):
    with pytest.raises(ValueError, match="severity"):
        replace(odd_rule, severity="fatal")
    with pytest.raises(ValueError, match="threshold"):
        replace(odd_rule, threshold=99)
    with pytest.raises(ValueError, match="unique"):
        evaluate_checks({"numbers": spark.range(1)}, [odd_rule, odd_rule])


def test_review_queue_outliers_match_reference_sql(spark, awkward_dir):
    queue = quality_review_queue(spark, awkward_dir).filter("check_id LIKE '%outliers'")
    expected = select(
        awkward_dir,
        """SELECT 'prices.return_outliers', ticker || ' ' || trade_date FROM return_flags
           UNION ALL
           SELECT 'sales.price_per_sqft_outliers', sale_id FROM checked_sales WHERE flagged""",
    )
    assert_same_rows(
        queue.select("check_id", "record_key"), expected.itertuples(index=False)
    )


def test_incorrect_return_formula_fails_reconciliation(sound, monkeypatch):
    def log_return(column, window):
        return F.ln(F.col(column) / F.lag(column).over(window))

    monkeypatch.setattr(cleaning, "relative_change", log_return)
    bars = sound["daily_prices"]
    assert (
        prices.find_unreconciled_returns(cleaning.daily_returns(bars), bars).count()
        == 18
    )


def test_fault_injection_detects_bad_close_only_for_low_volatility_ticker(spark):
    returns_by_ticker = {
        "CALM": [0.01, -0.01, 0.02, 0.0, 0.5],
        "WILD": [0.4, -0.4, 0.2, -0.2, 0.5],
        "NEW": [],
    }
    rows = [
        (
            ticker,
            date(2017, 3, 6 - len(returns) + day),
            math.prod(1 + r for r in returns[:day]) * 100.0,
        )
        for ticker, returns in returns_by_ticker.items()
        for day in range(len(returns) + 1)
    ]
    bars = spark.createDataFrame(
        rows, "ticker string, trade_date date, close_price double"
    )
    assert_same_rows(
        prices.evaluate_fault_injection(bars, date(2017, 3, 6)),
        [
            ("CALM", 0.5, 0.49 / (1.4826 * 0.01), True),
            ("WILD", 0.5, 0.3 / (1.4826 * 0.3), False),
        ],
    )
