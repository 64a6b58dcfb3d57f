"""Quality checks for prices and returns. They apply to both raw price rows and cleaned bars."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bricktape.cleaning.prices import PRICE_COLUMNS, daily_return
from bricktape.functions.columns import any_null, is_true
from bricktape.operators.outliers import with_robust_z

Z_LIMIT = 5.0
RETURN_TOLERANCE = 1e-9


def count_missing_fields() -> Column:
    """Count the nulls in each row's OHLC and volume columns."""
    return sum(F.col(name).isNull().cast("int") for name in (*PRICE_COLUMNS, "volume"))


def has_invalid_ohlc() -> Column:
    """Return true if the low is non-positive or the open or close is outside the low-high range."""
    low = F.col("low_price")
    high = F.col("high_price")
    open_close = ("open_price", "close_price")
    # least and greatest skip nulls, but the range check needs both the open and the close.
    out_of_range = ~any_null(open_close) & (
        (low > F.least(*open_close)) | (high < F.greatest(*open_close))
    )
    return (low <= 0) | out_of_range


def has_no_trades() -> Column:
    return F.col("volume") <= 0


def find_orphan_tickers(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Return tickers in ``prices`` but not in ``companies``, with their ``price_rows`` counts."""
    ticker_counts = prices.groupBy("ticker").agg(F.count("*").alias("price_rows"))
    return ticker_counts.join(
        companies.select("ticker").distinct(), "ticker", "left_anti"
    )


def find_unreconciled_returns(
    stored_returns: DataFrame, bars: DataFrame, tolerance: float = RETURN_TOLERANCE
) -> DataFrame:
    """Find stored returns that differ from those recomputed from the bars, or have no match.

    The formula is deliberately duplicated so that a bug in ``daily_return`` is also detected.
    """
    join_keys = ["ticker", "trade_date"]
    previous_close_sql = (
        "lag(close_price) OVER (PARTITION BY ticker ORDER BY trade_date)"
    )
    return_expr = F.try_divide("close_price", F.expr(previous_close_sql)) - 1
    recomputed_returns = bars.select(*join_keys, return_expr.alias("expected_return"))
    actual = F.col("stored_return")
    expected = F.col("expected_return")
    return (
        stored_returns.select(*join_keys, F.col("daily_return").alias("stored_return"))
        .join(recomputed_returns, join_keys, "left")
        .filter(
            (actual.isNull() != expected.isNull())
            | (F.abs(actual - expected) > tolerance)
        )
    )


def with_return_flags(returns: DataFrame, z_limit: float = Z_LIMIT) -> DataFrame:
    """Add ``robust_z``, computed per ticker, and ``flagged`` for magnitudes above ``z_limit``."""
    scored_df = with_robust_z(returns, ["ticker"], "daily_return")
    return scored_df.withColumn("flagged", is_true(F.abs("robust_z") > z_limit))


def return_outliers(returns: DataFrame, z_limit: float = Z_LIMIT) -> DataFrame:
    """Find daily returns that are outliers for their ticker."""
    outliers = with_return_flags(returns, z_limit).filter("flagged")
    return outliers.select("ticker", "trade_date", "daily_return", "robust_z")


def find_top_outliers(
    returns: DataFrame, top_n: int = 25, z_limit: float = Z_LIMIT
) -> DataFrame:
    """Return the ``top_n`` outliers by absolute robust z-score, to be reviewed first."""
    outliers = return_outliers(returns, z_limit)
    return outliers.orderBy(F.abs("robust_z").desc(), "ticker", "trade_date").limit(
        top_n
    )


def evaluate_fault_injection(
    bars: DataFrame, fault_date: date, z_limit: float = Z_LIMIT
) -> DataFrame:
    """Report per ticker whether the outlier check detects a known bad close on ``fault_date``."""
    returns = bars.select("ticker", "trade_date", daily_return().alias("daily_return"))
    return (
        with_return_flags(returns, z_limit)
        .filter((F.col("trade_date") == fault_date) & F.col("daily_return").isNotNull())
        .select(
            "ticker",
            F.col("daily_return").alias("planted_return"),
            "robust_z",
            F.col("flagged").alias("caught"),
        )
    )
