"""Test the column expressions. The malformed numbers and dates are synthetic."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from bricktape.functions import series
from bricktape.functions.dates import year_month, to_utc_date
from bricktape.functions.parsing import (
    finite_or_null,
    code_to_label,
    parse_date,
    parse_unsigned_int,
    parse_number,
)
from bricktape.functions.stats import pearson
from bricktape.functions.text import format_message, format_value
from tests.made_up import INF, NAN, UNPARSEABLE_DATES, UNPARSEABLE_NUMBERS


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates an expression over column ``x``, ordered by column ``n``."""

    def evaluate_expression(expression, values, data_type="string"):
        df = spark.createDataFrame(list(enumerate(values)), f"n int, x {data_type}")
        return [row[1] for row in df.select("n", expression).orderBy("n").collect()]

    return evaluate_expression


def test_parse_number_accepts_signs_decimals_and_spaces(evaluate):
    values = ["7", " +250000.50 ", "-3", "9" * 15, None]
    assert evaluate(parse_number("x"), values) == [7, 250000.5, -3, 10**15 - 1, None]


def test_parse_number_returns_null_for_malformed_input(evaluate):
    assert set(evaluate(parse_number("x"), [*UNPARSEABLE_NUMBERS, "1,000"])) == {None}


def test_parse_number_drops_commas_when_enabled(evaluate):
    assert evaluate(parse_number("x", drop_commas=True), ["1,250,000", ","]) == [
        1_250_000,
        None,
    ]


def test_parse_unsigned_int_rejects_signs_decimals_and_excess_digits(evaluate):
    values = [" 1960 ", "0", "19600", "-5", "1960.0", ""]
    assert evaluate(parse_unsigned_int("x", 4), values) == [
        1960,
        0,
        None,
        None,
        None,
        None,
    ]


def test_parse_date_uses_first_ten_characters(evaluate):
    values = ["2017-03-09 00:00:00", " 2016-02-29T23:59", "0001-01-01x"]
    assert evaluate(parse_date("x"), values) == [
        date(2017, 3, 9),
        date(2016, 2, 29),
        date(1, 1, 1),
    ]
    assert set(evaluate(parse_date("x"), UNPARSEABLE_DATES)) == {None}


def test_nan_and_infinities_become_null(evaluate):
    assert evaluate(finite_or_null("x"), [NAN, INF, -INF, -1.5], "double") == [
        None,
        None,
        None,
        -1.5,
    ]


def test_unknown_codes_map_to_null(evaluate):
    assert evaluate(code_to_label("x", {1: "a", 2: "b"}), [2, 3, None], "int") == [
        "b",
        None,
        None,
    ]


def test_date_functions_ignore_the_session_time_zone(evaluate, set_conf):
    set_conf("spark.sql.session.timeZone", "Asia/Tokyo")
    timestamps = [
        datetime(2017, 9, 30, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]
    assert evaluate(to_utc_date("x"), timestamps, "timestamp") == [
        date(2017, 9, 30),
        date(1969, 12, 31),
    ]
    dates = [date(1, 2, 3), date(2017, 1, 1)]
    assert evaluate(year_month("x"), dates, "date") == ["0001-02", "2017-01"]


@pytest.mark.parametrize(
    ("function", "arguments", "expected"),
    [
        (series.relative_change, (), [None, -2.0, -1.0, None]),
        (series.moving_average, (2,), [2.0, 0.0, -1.0, 3.0]),
        (series.full_moving_average, (2,), [None, 0.0, -1.0, 3.0]),
        (series.ratio_to_trailing_mean, (2,), [None, -1.0, None, -6.0]),
        (series.index_to_first, (), [100.0, -100.0, 0.0, 300.0]),
    ],
)
def test_series_expressions(evaluate, function, arguments, expected):
    expression = function("x", Window.orderBy("n"), *arguments)
    assert evaluate(expression, [2.0, -2.0, 0.0, 6.0], "double") == expected


def test_correlation_with_a_constant_returns_null_without_raising(spark):
    df = spark.range(5).select(
        F.col("id").cast("double").alias("x"), F.lit(0.1).alias("flat")
    )
    negative_corr, undefined_corr = df.agg(
        pearson("x", -F.col("x")), pearson("x", "flat")
    ).first()
    assert negative_corr == pytest.approx(-1)
    assert undefined_corr is None


def test_missing_value_is_formatted_as_null(evaluate):
    message = format_message("C=%s", format_value("x", "%.2f"))
    assert evaluate(message, [1.0, None], "double") == ["C=1.00", "C=null"]
