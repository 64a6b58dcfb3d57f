"""Pre-load validation of raw data: guardrail violation counts and source-specific rules."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bricktape.cleaning.sales import is_market_sale
from bricktape.domain import MIN_BARS_PER_TICKER, MIN_SALES
from bricktape.functions.columns import any_null, is_true
from bricktape.functions.parsing import finite_or_null
from bricktape.functions.text import format_message
from bricktape.quality.framework import CRITICAL, WARNING, RowRule
from bricktape.quality.guardrails import find_orphan_keys, count_violations
from bricktape.schemas import COMPANY_EXPORT, MARKET_EVENTS, PRICE_FILES, ROLLING_SALES

SOURCES_WITH_RULES = (MARKET_EVENTS, COMPANY_EXPORT, ROLLING_SALES, PRICE_FILES)


def guardrail_report(
    raw_prices: DataFrame,
    watchlist: DataFrame,
    raw_companies: DataFrame,
    raw_sales: DataFrame,
    *,
    min_bars_per_ticker: int = MIN_BARS_PER_TICKER,
    min_sales: int = MIN_SALES,
) -> DataFrame:
    """Count load guardrail violations in the raw sources, returning one row per guardrail."""
    price_violations = count_violations(
        raw_prices,
        min_rows=min_bars_per_ticker * watchlist.agg(F.count("*")).scalar(),
        filled=["close_price"],
        unique=["ticker", "trade_date"],
    )
    orphans = find_orphan_keys(raw_prices, watchlist, "ticker")
    company_violations = count_violations(
        raw_companies, filled=["symbol", "company_name", "sector"], unique=["symbol"]
    )
    sale_violations = count_violations(
        raw_sales.filter(is_market_sale()),
        min_rows=min_sales,
        filled=["borough", "sale_date"],
        unique=["borough_code", "block", "lot", "sale_date", "sale_price"],
    )
    reports = [
        _unpivot_violations(
            "prices", price_violations, "row_floor", "no_nulls", "unique"
        ),
        _unpivot_violations(
            "prices", orphans.agg(F.count("*").alias("known_ticker")), "known_ticker"
        ),
        _unpivot_violations("companies", company_violations, "no_nulls", "unique"),
        _unpivot_violations(
            "sales", sale_violations, "row_floor", "no_nulls", "unique"
        ),
    ]
    return reduce(DataFrame.unionByName, reports).withColumn(
        "passed", F.col("violations") == 0
    )


def source_rules() -> list[RowRule]:
    """Return rules for source fields that cleaning doesn't validate, defined like any user rule."""
    return [
        RowRule(
            check_id="events.dated",
            table=MARKET_EVENTS.name,
            dimension="completeness",
            severity=CRITICAL,
            description="an event needs a date to be matched with a move",
            fails=F.col("event_date").isNull(),
            key=F.coalesce("ticker", "sector", F.lit("market")),
            value=F.col("what"),
        ),
        RowRule(
            check_id="companies.cap_known",
            table=COMPANY_EXPORT.name,
            dimension="completeness",
            severity=WARNING,
            threshold=0.95,
            description="the market value is a positive number",
            fails=~is_true(finite_or_null("market_cap") > 0),
            key=F.col("row_id"),
            value=F.col("market_cap"),
        ),
        RowRule(
            check_id="sales.parcel_known",
            table=ROLLING_SALES.name,
            dimension="completeness",
            severity=WARNING,
            threshold=0.9999,
            description="the block and lot are given",
            fails=any_null(["block", "lot"]),
            key=F.col("row_id"),
            value=format_message("block %s, lot %s", "block", "lot"),
        ),
        RowRule(
            check_id="prices.open_interest",
            table=PRICE_FILES.name,
            dimension="validity",
            severity=CRITICAL,
            description="open interest, where there is any, is positive",
            population=F.col("open_int") != 0,
            fails=F.col("open_int") < 0,
            key=F.col("line_id"),
            value=F.col("open_int"),
        ),
    ]


def _unpivot_violations(source: str, counts: DataFrame, *guardrails: str) -> DataFrame:
    prefixed_columns = [F.col(name).alias(f"{source}_{name}") for name in guardrails]
    return counts.unpivot([], prefixed_columns, "guardrail", "violations")
