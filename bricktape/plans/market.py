"""Stock performance metrics: closing prices, returns, trends and rankings by ticker and sector."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bricktape import domain
from bricktape.cleaning.prices import ticker_window, volume_ratio
from bricktape.functions.columns import is_true
from bricktape.functions.dates import year_month
from bricktape.functions.series import index_to_first, moving_average
from bricktape.functions.stats import pearson, percent_change
from bricktape.operators.joins import Lookup
from bricktape.operators.ordering import with_rank
from bricktape.operators.panel import business_days
from bricktape.storage.scratch import checkpoint

# Moving averages within this fraction of the long average count as equal, not as a crossover.
CROSSOVER_TOLERANCE = 1e-9


def filter_by_sectors(df: DataFrame, companies: DataFrame, *sectors: str) -> DataFrame:
    """Return the rows whose ticker belongs to one of the given sectors."""
    return df.join(
        companies.filter(F.col("sector").isin(*sectors)), "ticker", "left_semi"
    )


def last_day_closes(bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Return each city-headquartered company's close on the dataset's last trading day."""
    last_closes_df = _get_first_and_last_close(bars).select(
        "ticker", "last_day", "last_close"
    )
    latest_df = checkpoint(last_closes_df.toDF("ticker", "trade_date", "close_price"))
    last_day_df = latest_df.filter(
        F.col("trade_date") == latest_df.agg(F.max("trade_date")).scalar()
    )
    return last_day_df.join(_filter_city_headquartered(companies), "ticker").select(
        "ticker", "company_name", "sector", "trade_date", "close_price"
    )


def first_to_last_change(
    bars: DataFrame, companies: DataFrame, sector: str = domain.REIT_SECTOR
) -> DataFrame:
    """Compute the percent change from first to last close for each ticker in the sector."""
    closes_df = _get_first_and_last_close(
        filter_by_sectors(bars, companies, sector)
    ).join(companies, "ticker")
    return closes_df.select(
        "ticker",
        "company_name",
        "first_close",
        "last_close",
        percent_change("first_close", "last_close").alias("pct_change"),
    )


def cumulative_return_rank(bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Rank the stocks still trading on the last day by cumulative return since their first bar."""
    cumulative_return = (F.col("last_close") - F.col("first_close")) / F.col(
        "first_close"
    )
    cumulative_returns_df = (
        _get_first_and_last_close(bars)
        .filter(F.col("last_day") == bars.agg(F.max("trade_date")).scalar())
        .join(companies, "ticker")
        .select("ticker", "company_name", cumulative_return.alias("gain"))
    )
    return with_rank(cumulative_returns_df, "gain", "ticker", "return_rank").select(
        "ticker",
        "company_name",
        (100 * F.col("gain")).alias("cumulative_return_pct"),
        "return_rank",
    )


def sector_mean_returns(
    returns: DataFrame,
    companies: DataFrame,
    days_per_year: int = domain.TRADING_DAYS_PER_YEAR,
) -> DataFrame:
    """Compute mean daily and annualised returns by sector for city-headquartered companies.

    Returns are pre-aggregated by ticker before the join, so only the aggregates are shuffled and
    sorted when ``companies`` is too large to broadcast.
    """
    per_ticker_df = (
        returns.filter(F.col("daily_return").isNotNull())
        .groupBy("ticker")
        .agg(F.sum("daily_return").alias("summed"), F.count("*").alias("days"))
    )
    mean_return_pct = 100 * F.sum("summed") / F.sum("days")
    return (
        per_ticker_df.join(_filter_city_headquartered(companies), "ticker")
        .groupBy("sector")
        .agg(
            F.count("*").alias("tickers"),
            mean_return_pct.alias("avg_daily_return_pct"),
            (days_per_year * mean_return_pct).alias("annualized_pct"),
        )
    )


def monthly_returns(returns: DataFrame) -> DataFrame:
    """Compute the mean, minimum and maximum daily return by ticker and month."""
    return (
        returns.filter(F.col("daily_return").isNotNull())
        .groupBy("ticker", year_month("trade_date").alias("month"))
        .agg(
            (100 * F.avg("daily_return")).alias("avg_daily_return_pct"),
            (100 * F.min("daily_return")).alias("worst_day_pct"),
            (100 * F.max("daily_return")).alias("best_day_pct"),
        )
    )


def moving_average_trend(
    bars: DataFrame,
    short_bars: int = domain.SHORT_AVERAGE_BARS,
    long_bars: int = domain.LONG_AVERAGE_BARS,
) -> DataFrame:
    """Compare the short and long moving averages for each bar and flag crossovers.

    Unlike the stored averages, these allow partial windows and start at a ticker's first bar.
    """
    window = ticker_window()
    short_ma_name = f"ma_{short_bars}"
    long_ma_name = f"ma_{long_bars}"
    is_above = F.col(short_ma_name) > F.col(long_ma_name) * (1 + CROSSOVER_TOLERANCE)
    trend = F.col("short_vs_long")
    return (
        bars.select(
            "ticker",
            "trade_date",
            "close_price",
            moving_average("close_price", window, short_bars).alias(short_ma_name),
            moving_average("close_price", window, long_bars).alias(long_ma_name),
        )
        .withColumn("short_vs_long", F.when(is_above, "above").otherwise("below"))
        .withColumn("crossed", is_true(trend != F.lag(trend).over(window)))
    )


def index_and_volume_ratio(bars: DataFrame) -> DataFrame:
    """Index each close to the ticker's first close and compute volume relative to recent bars."""
    return bars.select(
        "ticker",
        "trade_date",
        index_to_first("close_price", ticker_window()).alias("close_index"),
        volume_ratio().alias("volume_x"),
    )


def trading_days(bars: DataFrame) -> DataFrame:
    """Return each ticker's trading day count, date range and number of missing trading days."""
    total_days = bars.select("trade_date").distinct().agg(F.count("*")).scalar()
    per_ticker_df = bars.groupBy("ticker").agg(
        F.count("*").alias("trading_days"),
        F.min("trade_date").alias("first_day"),
        F.max("trade_date").alias("last_day"),
    )
    return per_ticker_df.withColumn("days_short", total_days - F.col("trading_days"))


def business_day_calendar(
    bars: DataFrame, window: domain.DateWindow = domain.ANALYSIS_WINDOW
) -> DataFrame:
    """Count the tickers priced on each weekday in the window; zero indicates a market holiday."""
    total_tickers = bars.select("ticker").distinct().agg(F.count("*")).scalar()
    daily_counts_df = bars.groupBy(F.col("trade_date").alias("calendar_date")).agg(
        F.count("*").alias("tickers_priced")
    )
    return (
        business_days(bars.sparkSession, window, "calendar_date")
        .join(daily_counts_df, "calendar_date", "left")
        .fillna(0, "tickers_priced")
        .withColumn("tickers_missing", total_tickers - F.col("tickers_priced"))
        .withColumn("market_closed", F.col("tickers_priced") == 0)
    )


def sector_period_returns(
    bars: DataFrame,
    companies: DataFrame,
    periods: DataFrame,
    sectors: Sequence[str] = (domain.REIT_SECTOR, domain.FINANCIAL_SECTOR),
) -> DataFrame:
    """Compute the mean return by sector and period for stocks priced on both boundary dates."""
    sector_tickers_df = companies.filter(F.col("sector").isin(*sectors)).select(
        "ticker", "sector"
    )
    boundaries_df = periods.unpivot(
        "period_label", ["start_day", "end_day"], "end", "trade_date"
    )
    boundary_closes = [
        F.max(F.when(F.col("end") == boundary, F.col("close_price"))).alias(boundary)
        for boundary in ("start_day", "end_day")
    ]
    # Unlike a join, a date filter can be pushed down below the bar cleaning step.
    boundary_dates = boundaries_df.agg(F.collect_set("trade_date")).scalar()
    return (
        Lookup(boundaries_df, ["trade_date"])
        .attach_to(bars.filter(F.array_contains(boundary_dates, F.col("trade_date"))))
        .join(sector_tickers_df, "ticker")
        .groupBy("sector", "period_label", "ticker")
        .agg(*boundary_closes)
        .dropna(subset=["start_day", "end_day"])
        .groupBy("sector", "period_label")
        .agg(
            F.count("*").alias("tickers"),
            F.avg(percent_change("start_day", "end_day")).alias("avg_return_pct"),
        )
    )


def leader_correlations(
    returns: DataFrame,
    companies: DataFrame,
    sector: str = domain.REIT_SECTOR,
    top_n: int = 3,
) -> DataFrame:
    """Compute the mean return correlation of a sector's largest companies with each sector.

    The largest companies have at most ``top_n`` returns per calendar day, so these are broadcast
    to avoid shuffling the full returns table for the join.
    """
    leaders_df = (
        companies.filter(F.col("sector") == sector)
        .orderBy(F.desc_nulls_last("market_cap"), "ticker")
        .limit(top_n)
    )
    non_null_returns_df = returns.select("ticker", "trade_date", "daily_return").dropna(
        subset="daily_return"
    )
    leader_returns_df = non_null_returns_df.join(
        F.broadcast(leaders_df), "ticker", "left_semi"
    ).withColumnsRenamed({"ticker": "reit", "daily_return": "reit_return"})
    return (
        non_null_returns_df.join(F.broadcast(leader_returns_df), "trade_date")
        .filter(F.col("ticker") != F.col("reit"))
        .groupBy("ticker", "reit")
        .agg(pearson("reit_return", "daily_return").alias("correlation"))
        .join(companies, "ticker")
        .groupBy("reit", F.col("sector").alias("vs_sector"))
        .agg(
            F.count("correlation").alias("pairs"),
            F.avg("correlation").alias("avg_correlation"),
        )
    )


def _filter_city_headquartered(companies: DataFrame) -> DataFrame:
    return companies.filter(F.col("is_city_hq") == 1)


def _get_first_and_last_close(bars: DataFrame) -> DataFrame:
    return bars.groupBy("ticker").agg(
        F.min_by("close_price", "trade_date").alias("first_close"),
        F.max_by("close_price", "trade_date").alias("last_close"),
        F.max("trade_date").alias("last_day"),
    )
