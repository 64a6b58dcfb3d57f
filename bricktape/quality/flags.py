"""Apply stored quality flags to tables. Flagged records are marked or filtered out, never deleted.

If a table ``version`` is given, only runs that checked that version are used, so a reloaded table
has no flags until it is checked again.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bricktape.quality.catalog import PRICE_OUTLIERS, RETURN_OUTLIERS, bar_key, sale_key
from bricktape.quality.history import QualityHistory
from bricktape.schemas import DQ_EXCEPTIONS

ANALYSIS_READY_VIEW = "analysis_ready_sales"


def with_stored_flags(
    df: DataFrame,
    key: Column,
    history: QualityHistory,
    check_id: str,
    version: str | None,
) -> DataFrame:
    """Add a ``flagged`` column marking keys that failed the check in the latest completed run."""
    exceptions_df = history.of_latest_run(DQ_EXCEPTIONS, version)
    flagged_keys_df = (
        exceptions_df.filter(F.col("check_id") == check_id)
        .select("record_key")
        .distinct()
    )
    joined_df = df.join(flagged_keys_df, key == F.col("record_key"), "left")
    return joined_df.select(
        *df.columns, F.col("record_key").isNotNull().alias("flagged")
    )


def with_stored_return_flags(
    moves: DataFrame, history: QualityHistory, version: str | None = None
) -> DataFrame:
    return with_stored_flags(moves, bar_key(), history, RETURN_OUTLIERS, version)


def with_stored_price_flags(
    sales: DataFrame, history: QualityHistory, version: str | None = None
) -> DataFrame:
    return with_stored_flags(sales, sale_key(), history, PRICE_OUTLIERS, version)


def create_analysis_ready_view(
    sales: DataFrame, history: QualityHistory, version: str | None = None
) -> DataFrame:
    """Register and return a temp view of sales without the latest completed run's price outliers.

    All sales are included before the first run. Each run completed in this session refreshes it.
    """
    checked_sales = with_stored_price_flags(sales, history, version)
    checked_sales.filter(~F.col("flagged")).drop("flagged").createOrReplaceTempView(
        ANALYSIS_READY_VIEW
    )
    history.keep_views_current(
        partial(create_analysis_ready_view, sales, history, version)
    )
    return sales.sparkSession.table(ANALYSIS_READY_VIEW)
