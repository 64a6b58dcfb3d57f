"""Clean raw price lines into one bar per ticker and date, and compute returns."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bricktape.domain import (
    ANALYSIS_WINDOW,
    LONG_AVERAGE_BARS,
    SHORT_AVERAGE_BARS,
    VOLUME_BASELINE_BARS,
    DateWindow,
)
from bricktape.functions.parsing import finite_or_null
from bricktape.functions.series import (
    full_moving_average,
    ratio_to_trailing_mean,
    relative_change,
)
from bricktape.operators.dedupe import keep_first
from bricktape.schemas import DAILY_PRICES

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")

_FILE_SUFFIX = ".US.TXT"


def ticker_from_filename() -> Column:
    """Extract the ticker from the file name, since the file contents don't include it."""
    name = F.upper("file_name")
    stem = F.left(name, F.length(name) - len(_FILE_SUFFIX))
    return F.when(name.endswith(_FILE_SUFFIX), stem).otherwise(name).alias("ticker")


def parse_price_lines(price_files: DataFrame) -> DataFrame:
    """Add the ticker to each line and replace NaN and infinite prices with null."""
    prices = [finite_or_null(column).alias(column) for column in PRICE_COLUMNS]
    return price_files.select(
        "line_id", ticker_from_filename(), "trade_date", *prices, "volume"
    )


def has_positive_close() -> Column:
    return F.col("close_price") > 0


def deduplicate_price_lines(
    lines: DataFrame,
    watchlist: DataFrame,
    window: DateWindow = ANALYSIS_WINDOW,
    *,
    whole_rows: bool = False,
) -> DataFrame:
    """Keep the first line with a positive close per watchlist ticker and date in the window.

    Deduplication runs before the join, so one oversized file can't skew it. Spark pushes the join
    down to the scan automatically when the watchlist is small enough to broadcast.
    """
    valid_lines = lines.filter(window.contains("trade_date") & has_positive_close())
    deduplicated = keep_first(
        valid_lines, DAILY_PRICES.key, "line_id", whole_rows=whole_rows
    )
    return deduplicated.join(watchlist.select("ticker"), "ticker", "left_semi")


def build_daily_bars(
    lines: DataFrame,
    watchlist: DataFrame,
    window: DateWindow = ANALYSIS_WINDOW,
    *,
    whole_rows: bool = False,
) -> DataFrame:
    """Build one bar per ticker and date, leaving invalid non-close values for quality checks."""
    deduplicated = deduplicate_price_lines(
        lines, watchlist, window, whole_rows=whole_rows
    )
    return deduplicated.select(*DAILY_PRICES.columns)


def ticker_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by date.

    Bars are deduplicated, so a partition has at most one row per day regardless of file size.
    """
    return Window.partitionBy("ticker").orderBy("trade_date")


def daily_return() -> Column:
    """Compute ``close / previous close - 1``; null for a ticker's first bar."""
    return relative_change("close_price", ticker_window())


def daily_returns(bars: DataFrame) -> DataFrame:
    """Compute daily returns and moving averages; an average is null until its window is full."""
    window_spec = ticker_window()
    return bars.select(
        "ticker",
        "trade_date",
        daily_return().alias("daily_return"),
        full_moving_average("close_price", window_spec, SHORT_AVERAGE_BARS).alias(
            "ma_7"
        ),
        full_moving_average("close_price", window_spec, LONG_AVERAGE_BARS).alias(
            "ma_30"
        ),
    )


def volume_ratio(baseline_bars: int = VOLUME_BASELINE_BARS) -> Column:
    """Divide a bar's volume by the ticker's mean over the preceding ``baseline_bars`` bars."""
    return ratio_to_trailing_mean("volume", ticker_window(), baseline_bars)


def compute_daily_moves(bars: DataFrame) -> DataFrame:
    """Compute the daily return and volume ratio for each bar."""
    return bars.select(
        "ticker",
        "trade_date",
        daily_return().alias("daily_return"),
        volume_ratio().alias("volume_x"),
    )
