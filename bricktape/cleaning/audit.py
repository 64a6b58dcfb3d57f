"""Source profiling and row count reconciliation, so that cleaning never drops rows silently."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bricktape.cleaning.prices import has_positive_close
from bricktape.cleaning.sales import (
    drop_reason_conditions,
    has_borough_and_date,
    is_market_sale,
)
from bricktape.domain import ANALYSIS_WINDOW, MIN_SALE_PRICE, DateWindow
from bricktape.functions.columns import count_by_condition, total
from bricktape.functions.stats import percent
from bricktape.schemas import PROPERTY_SALES

NO_FILE_NOTE = "no file"
EMPTY_WINDOW_NOTE = "empty window"


def profile_price_files(
    lines: DataFrame, window: DateWindow = ANALYSIS_WINDOW
) -> DataFrame:
    """Return per-ticker line counts and date ranges (overall and in-window) and invalid closes."""
    trade_date = F.col("trade_date")
    in_window = window.contains("trade_date")
    return lines.groupBy("ticker").agg(
        F.count("*").alias("file_lines"),
        F.count_if(trade_date.isNull()).alias("undated_lines"),
        F.min(trade_date).alias("first_date"),
        F.max(trade_date).alias("last_date"),
        F.count_if(in_window).alias("window_lines"),
        F.min(F.when(in_window, trade_date)).alias("first_window_date"),
        F.max(F.when(in_window, trade_date)).alias("last_window_date"),
        F.count_if(in_window & F.col("close_price").isNull()).alias("close_missing"),
        F.count_if(in_window & ~has_positive_close()).alias("close_not_positive"),
    )


def find_tickers_without_prices(profile: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return each watchlist ``ticker`` with no lines in the window, with the reason in ``note``."""
    note = F.when(F.col("window_lines").isNull(), NO_FILE_NOTE).when(
        F.col("window_lines") == 0, EMPTY_WINDOW_NOTE
    )
    tickers = watchlist.select("ticker").join(profile, "ticker", "left")
    return tickers.select("ticker", note.alias("note")).dropna(subset="note")


def profile_warm_up(returns: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count each ticker's ``bars`` and the warm-up nulls in its returns and moving averages."""
    nulls = {
        f"{name}_nulls": F.col(name).isNull()
        for name in ("daily_return", "ma_7", "ma_30")
    }
    bar_count = F.count("*").alias("bars")
    return returns.groupBy("ticker").agg(
        bar_count, *count_by_condition(nulls), *extra_aggs
    )


def count_coercion_failures(
    parsed: DataFrame, amount_columns: Mapping[str, str]
) -> DataFrame:
    """Count the originally null, parsed and unparseable values in each amount column."""
    row_count = F.count("*")
    column_stats = [
        F.struct(
            F.lit(source).alias("column_name"),
            row_count.alias("total_rows"),
            (row_count - F.count(f"{name}_text")).alias("null_before"),
            F.count(name).alias("readable"),
            (F.count(f"{name}_text") - F.count(name)).alias("lost"),
        )
        for source, name in amount_columns.items()
    ]
    return parsed.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )


def summarize_drop_reasons(
    parsed: DataFrame, min_price: float = MIN_SALE_PRICE
) -> DataFrame:
    """Return the count and percentage of rows that match each drop reason."""
    reasons = drop_reason_conditions(min_price)
    return (
        parsed.agg(F.count("*").alias("rows"), *count_by_condition(reasons))
        .unpivot("rows", list(reasons), "reason", "matching_rows")
        .select(
            "reason", "matching_rows", percent("matching_rows", "rows").alias("pct")
        )
    )


def build_row_funnel(
    df: DataFrame,
    input_count: Column,
    step_counts: Mapping[str, Column],
    *,
    lossless: Collection[str] = (),
) -> DataFrame:
    """Return row counts before and after each step, aggregated in a single pass.

    Evaluating the result fails if a step adds rows, or if a ``lossless`` step drops any.
    """
    counts = [input_count, *step_counts.values()]
    steps = [
        F.struct(
            F.lit(step_no).alias("step_no"),
            F.lit(step).alias("step"),
            counts[step_no - 1].alias("rows_before"),
            counts[step_no].alias("rows_after"),
        )
        for step_no, step in enumerate(step_counts, start=1)
    ]
    dropped = F.col("rows_before") - F.col("rows_after")
    is_violation = (dropped < 0) | ((dropped > 0) & F.col("step").isin(*lossless))
    error_message = F.format_string(
        "step %s may not turn %d rows into %d", "step", "rows_before", "rows_after"
    )
    return (
        df.agg(F.array(*steps).alias("steps"))
        .select(F.inline("steps"))
        .withColumn(
            "dropped",
            F.when(is_violation, F.raise_error(error_message)).otherwise(dropped),
        )
        .withColumn(
            "dropped_pct", F.coalesce(percent("dropped", "rows_before"), F.lit(0.0))
        )
    )


def build_price_funnel(
    lines: DataFrame, watchlist: DataFrame, window: DateWindow = ANALYSIS_WINDOW
) -> DataFrame:
    """Reconcile row counts at each cleaning step from price lines to daily bars."""
    in_window = window.contains("trade_date")
    is_valid = in_window & has_positive_close()
    ticker_counts = lines.groupBy("ticker").agg(
        F.count("*").alias("lines"),
        F.count_if(in_window).alias("window"),
        F.count_if(is_valid).alias("usable"),
        F.size(F.collect_set(F.when(is_valid, F.col("trade_date")))).alias("unique"),
    )
    watchlist_tickers = watchlist.select("ticker", F.lit(True).alias("listed"))
    count_columns = {
        "watchlist": "lines",
        "window": "window",
        "usable": "usable",
        "unique": "unique",
    }
    step_counts = {
        step: total(F.when(F.col("listed"), F.col(column)))
        for step, column in count_columns.items()
    }
    return build_row_funnel(
        ticker_counts.join(watchlist_tickers, "ticker", "left"),
        total("lines"),
        step_counts,
    )


def build_sales_funnel(
    export_rows: DataFrame, min_price: float = MIN_SALE_PRICE
) -> DataFrame:
    """Reconcile row counts at each cleaning step from export rows to sales."""
    is_market = is_market_sale(min_price)
    is_valid = is_market & has_borough_and_date()
    step_counts = {
        "market": F.count_if(is_market),
        "usable": F.count_if(is_valid),
        "unique": F.count_distinct(F.when(is_valid, F.struct(*PROPERTY_SALES.key))),
    }
    return build_row_funnel(export_rows, F.count("*"), step_counts)
