"""A streaming query that maintains each ticker's latest close, return and moving averages.

Each stored row holds the ticker's most recent bars, enough for the long moving average. No other
state is needed: bars are only ever added, so a bar evicted from that list can never re-enter it.
Late and duplicate lines are merged into the list by the same rule as in the batch job.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bricktape.cleaning.prices import deduplicate_price_lines, parse_price_lines
from bricktape.domain import (
    ANALYSIS_WINDOW,
    LONG_AVERAGE_BARS,
    SHORT_AVERAGE_BARS,
    DateWindow,
)
from bricktape.operators.dedupe import keep_first
from bricktape.schemas import DAILY_PRICES, TableSpec
from bricktape.storage.keyed import KeyedTable
from bricktape.streaming.runner import start_foreach_batch

_BAR_COLUMNS = ("trade_date", "close_price", "line_id")

LATEST_RETURNS = TableSpec(
    "latest_returns",
    {
        "ticker": "string",
        "trade_date": "date",
        "close_price": "double",
        "daily_return": "double",
        "ma_7": "double",
        "ma_30": "double",
        "recent_bars": "array<struct<trade_date:date,close_price:double,line_id:bigint>>",
    },
    key=("ticker",),
)


def start_latest_returns_stream(
    price_files: DataFrame,
    watchlist: DataFrame,
    output: str,
    every: str | None = None,
    window: DateWindow = ANALYSIS_WINDOW,
) -> StreamingQuery:
    """Upsert the latest metrics for every ticker in each micro-batch of price lines."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table = KeyedTable(batch_df.sparkSession, output, LATEST_RETURNS)
        new_bars = deduplicate_price_lines(batch_df, watchlist, window)
        affected = table.read().join(
            batch_df.select("ticker").distinct(), "ticker", "left_semi"
        )
        existing_bars = affected.select("ticker", F.inline("recent_bars"))
        table.upsert(_compute_latest_returns(new_bars.unionByName(existing_bars)))

    lines = parse_price_lines(price_files).select("ticker", *_BAR_COLUMNS)
    return start_foreach_batch(lines, process_batch, output, every)


def read_latest_returns(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest returns table under ``output``, without its state column."""
    return KeyedTable(spark, output, LATEST_RETURNS).read().drop("recent_bars")


def _compute_latest_returns(bars: DataFrame) -> DataFrame:
    """Compute each ticker's latest close, return and moving averages.

    A ticker has at most one new and one existing bar per day here, so its bars fit in one task.
    """
    newest_first = F.sort_array(F.collect_list(F.struct(*_BAR_COLUMNS)), asc=False)
    bars_by_ticker = (
        keep_first(bars.repartition("ticker"), DAILY_PRICES.key, "line_id")
        .groupBy("ticker")
        .agg(F.slice(newest_first, 1, LONG_AVERAGE_BARS).alias("recent_bars"))
    )
    closes = F.col("recent_bars.close_price")
    return bars_by_ticker.withColumns(
        {
            "trade_date": F.get("recent_bars.trade_date", 0),
            "close_price": F.get(closes, 0),
            "daily_return": F.get(closes, 0) / F.get(closes, 1) - 1,
            "ma_7": _mean_of_first(closes, SHORT_AVERAGE_BARS),
            "ma_30": _mean_of_first(closes, LONG_AVERAGE_BARS),
        }
    )


def _mean_of_first(values: Column, length: int) -> Column:
    total = F.aggregate(F.slice(values, 1, length), F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(values) >= length, total / length)
