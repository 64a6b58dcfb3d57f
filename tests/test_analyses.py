"""Test the analyses on small datasets with hand-calculated expected results."""

from datetime import UTC, date, datetime

import pytest

from bricktape.plans import feed, flagged_sales, indexes, market, moves, property_market
from bricktape.schemas import MARKET_EVENTS
from tests.compare import assert_same_rows

BARS_SCHEMA = "ticker string, trade_date date, close_price double"
MOVES_SCHEMA = "ticker string, trade_date date, daily_return double, volume_x double, flagged boolean"
SALES_SCHEMA = (
    "sale_id long, borough string, block long, lot long, "
    "sale_date date, sale_price double, gross_sqft double"
)

JAN, FEB, MAR, APR = (date(2017, month, 2) for month in (1, 2, 3, 4))


@pytest.fixture
def companies(spark):
    rows = [
        ("A", "Alder", "Real Estate"),
        ("B", "Birch", "Real Estate"),
        ("C", "Cedar", None),
    ]
    return spark.createDataFrame(
        rows, "ticker string, company_name string, sector string"
    )


def test_each_index_uses_its_own_first_month_as_base(spark, companies):
    bars = [
        ("A", FEB, 10.0),
        ("B", FEB, 30.0),
        ("A", MAR, 18.0),
        ("C", MAR, 99.0),
        ("A", APR, 1.0),
    ]
    prices = {JAN: 40_000.0, FEB: 50_000.0, MAR: 60_000.0}
    sales = [(1, "Bronx", 1, 1, day, price, 10.0) for day, price in prices.items()]
    result = indexes.stocks_vs_property(
        spark.createDataFrame(bars, BARS_SCHEMA),
        companies,
        spark.createDataFrame(sales, SALES_SCHEMA),
    )
    assert_same_rows(
        result, [("2017-02", 100.0, 125.0, 25.0), ("2017-03", 90.0, 150.0, 60.0)]
    )


def test_correlation_is_null_for_changes_constant_up_to_float_error(spark):
    rows = [
        ("2017-01", 100.0, 100.0, 100.0),
        ("2017-02", 120.0, 80.0, 110.0),
        ("2017-05", 60.0, 120.0, 121.0),
        ("2017-06", 60.0, 120.0, 133.1),
    ]
    levels = spark.createDataFrame(
        rows, ["month", "reit_index", *indexes.PROPERTY_SERIES]
    )
    assert_same_rows(
        indexes.change_correlation(levels),
        [("all sales", 3, -1.0), ("quality flags removed", 3, None)],
    )


def test_tied_returns_share_a_rank_and_skip_the_next(spark, companies):
    closes = {"A": (10.0, 15.0), "B": (2.0, 3.0), "C": (8.0, 6.0)}
    bars = [
        (ticker, day, close)
        for ticker in closes
        for day, close in zip((JAN, FEB), closes[ticker])
    ]
    ranked = market.cumulative_return_rank(
        spark.createDataFrame(bars, BARS_SCHEMA), companies
    )
    expected = [
        ("A", "Alder", 50.0, 1),
        ("B", "Birch", 50.0, 1),
        ("C", "Cedar", -25.0, 3),
    ]
    assert_same_rows(ranked, expected)


def test_equal_moving_averages_count_as_below_to_avoid_false_crossovers(spark):
    closes = [0.1, 0.1, 0.1, 0.1, 0.4, 0.4, 0.1]
    bars = [
        ("A", date(2017, 1, day), close) for day, close in enumerate(closes, start=1)
    ]
    trend = market.moving_average_trend(spark.createDataFrame(bars, BARS_SCHEMA), 2, 3)
    crossovers = trend.filter("crossed").selectExpr("day(trade_date)", "short_vs_long")
    assert_same_rows(crossovers, [(5, "above"), (7, "below")])


def test_event_matches_a_stock_once_across_all_scopes(spark, companies):
    move_rows = [
        ("A", JAN, 0.3, 3.0, True),
        ("B", JAN, 0.1, 1.0, False),
        ("C", FEB, 0.2, None, True),
    ]
    events = [
        (JAN, "A", "Real Estate", "earnings", "both scopes"),
        (JAN, "B", "Real Estate", "analyst", "its sector"),
        (JAN, None, None, None, "the market"),
        (JAN, "B", None, "earnings", "another stock"),
        (FEB, "B", None, "earnings", "no sector, like C"),
    ]
    attributions = moves.attribute_moves_to_events(
        spark.createDataFrame(move_rows, MOVES_SCHEMA),
        companies,
        spark.createDataFrame(events, MARKET_EVENTS.ddl),
    )
    assert_same_rows(
        attributions.select("ticker", "kind", "what", "stock_specific_pct"),
        [
            ("A", "earnings", "both scopes", 20.0),
            ("A", "analyst", "its sector", 20.0),
            ("A", "UNEXPLAINED", "the market", 20.0),
            ("C", "UNEXPLAINED", None, None),
        ],
    )


def test_triage_distinguishes_market_moves_news_and_bad_prices(spark):
    rows = [(ticker, JAN, 0.1, 5.0, True) for ticker in "ABC"]
    rows += [("A", FEB, 0.1, 2.0, True), ("B", MAR, 0.1, None, True)]
    rows += [("D", MAR, 0.12, 1.0, True), ("D", APR, -0.11, 1.0, True)]
    classified = moves.classify_flagged_moves(spark.createDataFrame(rows, MOVES_SCHEMA))
    assert_same_rows(
        classified.select("ticker", "trade_date", "verdict"),
        [
            *((ticker, JAN, "market day") for ticker in "ABC"),
            ("A", FEB, "heavy volume"),
            ("B", MAR, "unclear"),
            ("D", MAR, "reverting"),
            ("D", APR, "reverting"),
        ],
    )


def test_deals_and_resales_require_a_complete_parcel_id(spark):
    rows = [
        (4, "Bronx", 1, 1, JAN, 90_000.0, 100.0),
        (2, "Bronx", 1, 2, JAN, 90_000.0, 200.0),
        (3, "Bronx", 1, None, JAN, 90_000.0, 50.0),
        (5, "Bronx", 1, None, FEB, 70_000.0, 50.0),
        (1, "Bronx", 1, 1, FEB, 99_000.0, 100.0),
    ]
    sales = spark.createDataFrame(rows, SALES_SCHEMA)
    expected_deal = (2, "Bronx", 1, JAN, 90_000.0, 2, 300.0, 300.0, 675.0)
    assert_same_rows(property_market.multi_lot_deals(sales), [expected_deal])
    expected_resale = (1, 4, "Bronx", 1, 1, FEB, 31, 10.0, True)
    assert_same_rows(property_market.parcel_resales(sales), [expected_resale])


def test_flagged_sale_is_counted_once_when_multiple_lots_share_its_price(spark):
    rows = [(JAN, 1e4, 100.0, True), (FEB, 9e5, 10.0, True)] + [
        (FEB, 9e5, 900.0, False)
    ] * 3
    sales = spark.createDataFrame(
        rows, ["sale_date", "sale_price", "gross_sqft", "flagged"]
    )
    checked_sales = sales.selectExpr(
        "*", "'Bronx' AS borough", "'01 HOMES' AS building_class_category"
    )
    summary = flagged_sales.summarise_flags_by_side(checked_sales)
    assert_same_rows(summary, [("too cheap", 1, 0), ("too expensive", 1, 1)])


def test_watermark_never_decreases_and_retried_records_are_deduplicated(spark):
    def make_record(record_id, arrival_day, sale_day):
        return (
            record_id,
            datetime(2017, 1, arrival_day, 23, tzinfo=UTC),
            date(2017, 1, sale_day),
        )

    rows = [
        make_record(1, 10, 9),
        *[make_record(2, 11, 2)] * 2,
        make_record(3, 12, 9),
        make_record(4, 12, 8),
    ]
    result = feed.summarise_late_arrivals(
        spark.createDataFrame(rows, ["record_id", "arrived_at", "sale_date"])
    )
    select_exprs = [
        "day(arrival_day)",
        "records",
        "avg_lag_days",
        "day(mark)",
        "behind_mark",
    ]
    assert_same_rows(
        result.selectExpr(*select_exprs),
        [(10, 1, 1.0, None, 0), (11, 1, 9.0, 9, 1), (12, 2, 3.5, 9, 1)],
    )
