"""Test named queries on small synthetic datasets against hand-calculated results."""

from datetime import date

import pytest

from bricktape import schemas
from bricktape.named_queries import NAMED_QUERIES
from tests.compare import assert_same_rows
from tests.made_up import (
    make_export_row,
    make_feed_record,
    add_row_numbers,
    make_price_line,
    make_rows,
    write_sources,
)


@pytest.fixture
def query(spark, tmp_path):
    return lambda name, **tables: NAMED_QUERIES[name](
        spark, write_sources(tmp_path, **tables)
    )


def make_market_sources(
    **stocks: tuple[str, list[float | None]],
) -> dict[str, list[dict]]:
    """Build source tables from each ticker's sector and daily closing prices, starting 1 March."""
    price_lines = [
        make_price_line(ticker, date(2017, 3, day), close)
        for ticker, (_, closes) in stocks.items()
        for day, close in enumerate(closes, start=1)
    ]
    companies = [
        (i, ticker, ticker, sector, 1e9)
        for i, (ticker, (sector, _)) in enumerate(stocks.items())
    ]
    return {
        "price_files": add_row_numbers(price_lines, "line_id"),
        "company_export": make_rows(schemas.COMPANY_EXPORT, *companies),
        "watchlist": [{"ticker": ticker} for ticker in stocks],
    }


def make_sales_at_psf(*prices_per_sqft: float, **overrides) -> list[dict]:
    return [
        make_export_row(lot=lot, sale_price=f"{psf * 1000:.0f}", **overrides)
        for lot, psf in enumerate(prices_per_sqft)
    ]


def test_period_returns_require_start_and_end_prices_and_are_equal_weighted(query):
    sources = make_market_sources(
        A=("Real Estate", [10.0, 99.0, 12.0]),
        B=("Real Estate", [200.0, 1.0, 180.0]),
        C=("Real Estate", [10.0, 20.0, None]),
        D=("Financials", [4.0, 4.0, 6.0]),
        E=("Energy", [1.0, 2.0, 3.0]),
    )
    end_date = date(2017, 3, 3)
    date_ranges = [
        ("all", date(2017, 3, 1), end_date),
        ("shut", date(2017, 2, 28), end_date),
    ]
    periods = make_rows(schemas.STUDY_PERIODS, *date_ranges)
    result_df = query("sector_period_returns", **sources, study_periods=periods)
    assert_same_rows(
        result_df, [("Real Estate", "all", 2, 5.0), ("Financials", "all", 1, 50.0)]
    )


def test_average_correlation_excludes_pairs_with_undefined_correlation(query):
    closes = [10.0, 20.0, 10.0, 20.0]
    inverse_closes = [20.0, 10.0, 20.0, 10.0]
    sources = make_market_sources(
        R=("Real Estate", closes),
        A=("Financials", closes),
        B=("Financials", closes),
        C=("Financials", inverse_closes),
        D=("Financials", [5.0] * 4),
        E=("Energy", [5.0] * 4),
    )
    result_df = query("reit_sector_correlation", **sources)
    assert_same_rows(
        result_df, [("R", "Financials", 3, 1 / 3), ("R", "Energy", 0, None)]
    )


def test_exception_state_is_derived_from_last_two_completed_runs(query):
    run_ids_by_key = {
        "closed": [1, 3],
        "resolved": [1, 2, 2],
        "persisting": [2, 5],
        "new": [1, 5],
    }
    run_ids_by_key["only in a stopped run"] = [6]
    exceptions = [
        (run_id, "c", key, None)
        for key, run_ids in run_ids_by_key.items()
        for run_id in run_ids
    ]
    result_df = query(
        "exception_history",
        dq_runs=[{"run_id": run_id} for run_id in (1, 2, 5)],
        dq_exceptions=make_rows(schemas.DQ_EXCEPTIONS, *exceptions),
    )
    expected_stats = {
        "closed": (1, 1, 1),
        "resolved": (2, 1, 2),
        "persisting": (2, 2, 5),
        "new": (2, 1, 5),
    }
    assert_same_rows(
        result_df, [("c", key, *stats, key) for key, stats in expected_stats.items()]
    )


def test_quality_trend_skips_incomplete_runs_and_runs_without_the_check(query):
    check_outcomes = [
        (1, "a", 4, "WARN"),
        (2, "b", 0, "PASS"),
        (3, "a", 9, "FAIL"),
        (5, "a", 1, "PASS"),
    ]
    dq_results = [
        dict(
            run_id=run_id,
            check_id=check_id,
            rows_failed=rows_failed,
            pass_rate=1 - rows_failed / 10,
            status=status,
        )
        for run_id, check_id, rows_failed, status in check_outcomes
    ]
    dq_runs = [{"run_id": run_id, "run_at": f"day {run_id}"} for run_id in (1, 2, 5)]
    assert_same_rows(
        query("quality_trend", dq_runs=dq_runs, dq_results=dq_results),
        [
            (1, "a", "day 1", 4, 60.0, "WARN", None, None),
            (2, "b", "day 2", 0, 100.0, "PASS", None, None),
            (5, "a", "day 5", 1, 90.0, "PASS", -3, "WARN"),
        ],
    )


def test_guardrail_report_counts_all_violations(query):
    sources = make_market_sources(A=("Energy", [1.0, None, 3.0]), B=(None, [1.0]))
    sources["price_files"] += [sources["price_files"][0]] * 2
    sources["price_files"] += [
        make_price_line("STRAY", date(2017, 3, day), 1.0) for day in (1, 2)
    ]
    export_rows = [
        make_export_row(),
        make_export_row(),
        make_export_row(borough=9),
        make_export_row(sale_price="1"),
    ]
    result_df = query(
        "guardrail_report",
        **sources,
        rolling_sales=add_row_numbers(export_rows, "row_id"),
    )
    violations = {
        "prices": {"row_floor": 400 - 8, "no_nulls": 1, "unique": 2, "known_ticker": 1},
        "companies": {"no_nulls": 1, "unique": 0},
        "sales": {"row_floor": 20_000 - 3, "no_nulls": 1, "unique": 1},
    }
    expected = [
        (f"{table}_{rule}", count, count == 0)
        for table, rules in violations.items()
        for rule, count in rules.items()
    ]
    assert_same_rows(result_df, expected)


def test_feed_export_reconciliation_counts_distinct_sales(query):
    export_rows = [
        *make_sales_at_psf(500, 500, 600),
        make_export_row(block=2, neighborhood=None),
    ]
    feed_records = [
        make_feed_record(1, "2017-03-09"),
        make_feed_record(2, "2017-03-09"),
        make_feed_record(3, "2017-03-09", neighborhood=None),
        make_feed_record(4, "2017-04-01"),
        make_feed_record(5, "2017-04-01", sale_price="10"),
    ]
    sources = {
        "rolling_sales": add_row_numbers(export_rows, "row_id"),
        "sales_feed": feed_records,
    }
    result_df = query("feed_export_reconciliation", **sources)
    assert_same_rows(
        result_df, [("2017-03", "Brooklyn", 2, 1, 0), ("2017-04", "Brooklyn", 0, 0, 1)]
    )


def test_second_trimming_round_removes_previously_masked_outliers(query):
    # Round 1 has Q1 = 100 and Q3 = 200, so the upper fence is 1,600. In round 2 both quartiles are 100.
    export_rows = add_row_numbers(
        make_sales_at_psf(*[100] * 30, *[200] * 6, 1000, *[5000] * 4), "row_id"
    )
    result_df = query("iterative_psf_trimming", rolling_sales=export_rows)
    expected = [(200.0, 2)] * 6 + [(1000.0, 2)] + [(5000.0, 1)] * 4
    assert_same_rows(result_df.select("psf", "removed_in_round"), expected)


def test_busiest_neighborhoods_breaks_ties_by_name(query):
    sale_counts = {f"N{i:02}": 100 for i in range(16)} | {"Z": 101, "A": 99}
    export_rows = [
        row
        for block, (name, count) in enumerate(sale_counts.items())
        for row in make_sales_at_psf(*[500] * count, block=block, neighborhood=name)
    ]
    result_df = query(
        "busiest_neighborhoods",
        rolling_sales=add_row_numbers(export_rows[::-1], "row_id"),
    )
    assert {row.neighborhood for row in result_df.collect()} == {
        "Z",
        *(f"N{i:02}" for i in range(14)),
    }


def test_psf_review_queue_breaks_ties_by_sale_id(query):
    export_rows = add_row_numbers(
        make_sales_at_psf(*[9000] * 30, 9001, *[500] * 200), "row_id"
    )
    result_df = query("psf_review_queue", rolling_sales=export_rows)
    assert {row.sale_id for row in result_df.collect()} == {31, *range(1, 25)}
