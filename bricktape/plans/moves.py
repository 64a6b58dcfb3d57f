"""Analyses that distinguish real market events from data errors among flagged price moves.

``moves`` has one row per bar, with ``daily_return``, ``volume_x`` (volume relative to recent days)
and ``flagged`` (the result of the outlier check).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bricktape.cleaning.prices import ticker_window
from bricktape.functions.columns import any_of, is_true
from bricktape.functions.stats import percent
from bricktape.operators.dedupe import anti_join
from bricktape.operators.panel import with_daily_aggregates, with_leave_one_out_mean
from bricktape.storage.scratch import checkpoint, store

HEAVY_VOLUME_RATIO = 2.0

# Minimum count and percentage of a day's returns that must be flagged for a market-wide move.
MARKET_DAY_MIN_FLAGS = 3
MARKET_DAY_PCT = 5

_EVENT_JOIN_KEYS = ("event_date", "ticker", "sector")


def attribute_moves_to_events(
    moves: DataFrame, companies: DataFrame, events: DataFrame
) -> DataFrame:
    """Join each flagged move to all matching events and add the other stocks' mean return.

    Unmatched moves are unioned in afterwards instead of using an outer join, because Spark can
    only split skewed partitions on the events side across tasks in an inner join.
    """
    moves = store(moves)
    flagged_df = moves.filter("flagged").join(
        companies.select("ticker", "sector"), "ticker", "left"
    )
    flagged_df = checkpoint(
        with_leave_one_out_mean(
            flagged_df, moves, "trade_date", "daily_return", "others"
        )
    )
    matched_df = with_matching_events(flagged_df, events)
    has_event_df = with_matching_events(
        flagged_df, events.select(*_EVENT_JOIN_KEYS).distinct()
    )
    unmatched_df = anti_join(flagged_df, has_event_df, ["ticker", "trade_date"])
    move_pct = 100 * F.col("daily_return")
    others_pct = 100 * F.col("others")
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True).select(
        "trade_date",
        "ticker",
        F.coalesce("kind", F.lit("UNEXPLAINED")).alias("kind"),
        "what",
        move_pct.alias("move_pct"),
        "volume_x",
        others_pct.alias("others_pct"),
        (move_pct - others_pct).alias("stock_specific_pct"),
    )


def with_matching_events(stock_days: DataFrame, events: DataFrame) -> DataFrame:
    """Join each stock-day to its ticker-level, sector-level and market-wide events.

    Joining on date and then filtering by scope would produce a Cartesian product within each day.
    Instead, both sides are exploded by scope, and the join key is date and scope.
    """
    ticker, sector = F.col("ticker"), F.col("sector")
    specific_scopes = [
        F.concat(F.lit("ticker:"), ticker),
        F.concat(F.lit("sector:"), sector),
    ]
    market_scope = F.lit("market")
    scoped_stocks_df = stock_days.withColumn(
        "scope", F.explode(F.array(*specific_scopes, market_scope))
    )
    event_scopes = F.array(
        *specific_scopes, F.when(ticker.isNull() & sector.isNull(), market_scope)
    )
    detail_columns = [name for name in events.columns if name not in _EVENT_JOIN_KEYS]
    scoped_events_df = events.select(
        F.col("event_date").alias("trade_date"),
        F.explode(event_scopes).alias("scope"),
        ticker.alias("event_ticker"),
        *detail_columns,
    )
    # An event that specifies both a ticker and its sector must match that ticker only once.
    is_duplicate_match = F.col("scope").startswith("sector:") & is_true(
        F.col("event_ticker") == ticker
    )
    matched_df = scoped_stocks_df.join(
        scoped_events_df, ["trade_date", "scope"]
    ).filter(~is_duplicate_match)
    return matched_df.select(*stock_days.columns, *detail_columns)


def compare_flagged_volume(moves: DataFrame) -> DataFrame:
    """Compare relative trading volume between flagged moves and all other days."""
    day_category = F.when(F.col("flagged"), "flagged move").otherwise("every other day")
    heavy_volume_count = F.count_if(F.col("volume_x") >= HEAVY_VOLUME_RATIO)
    return (
        moves.filter(F.col("volume_x").isNotNull())
        .groupBy(day_category.alias("days"))
        .agg(
            F.count("*").alias("n"),
            F.avg("volume_x").alias("avg_volume_x"),
            percent(heavy_volume_count, F.count("*")).alias("pct_at_2x_or_more"),
        )
    )


def flags_by_day(moves: DataFrame) -> DataFrame:
    """Aggregate flagged tickers by day; many flags suggest a market-wide move, not bad data."""
    return (
        moves.filter("flagged")
        .groupBy("trade_date")
        .agg(
            F.count("*").alias("tickers_flagged"),
            F.array_join(F.sort_array(F.collect_list("ticker")), "; ").alias("tickers"),
            (100 * F.min("daily_return")).alias("lowest_move_pct"),
            (100 * F.max("daily_return")).alias("highest_move_pct"),
        )
    )


def classify_flagged_moves(
    moves: DataFrame,
    *,
    market_day_flags: int = MARKET_DAY_MIN_FLAGS,
    market_day_pct: float = MARKET_DAY_PCT,
    heavy_volume: float = HEAVY_VOLUME_RATIO,
) -> DataFrame:
    """Assign a ``verdict`` to each flagged move using only price and volume data.

    Many flags on one day indicate a market-wide move, and heavy volume indicates company news.
    A move with an opposite flagged move on the previous or next bar is likely a bad price.
    """
    direction = F.when(F.col("flagged"), F.signum("daily_return"))
    is_reversal = any_of(
        direction * offset_fn(direction).over(ticker_window()) < 0
        for offset_fn in (F.lag, F.lead)
    )
    moves = store(moves.withColumn("is_undone", is_reversal))
    flagged_df = with_daily_aggregates(
        moves.filter("flagged"),
        moves,
        "trade_date",
        day_flags=F.count_if("flagged"),
        day_returns=F.count("daily_return"),
    )
    is_market_wide = (F.col("day_flags") >= market_day_flags) & (
        100 * F.col("day_flags") >= market_day_pct * F.col("day_returns")
    )
    verdict = (
        F.when(is_market_wide, "market day")
        .when(F.col("volume_x") >= heavy_volume, "heavy volume")
        .when(F.col("is_undone"), "reverting")
        .otherwise("unclear")
        .alias("verdict")
    )
    return flagged_df.select(
        "ticker", "trade_date", "daily_return", "volume_x", verdict
    )
