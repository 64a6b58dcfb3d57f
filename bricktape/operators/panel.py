"""Operators for panel data: many entities, each observed on a subset of days.

The number of entities grows with the data, but days are bounded by the calendar. A list of days,
or one row per day, therefore always fits in a single task or a broadcast.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bricktape.domain import DateWindow
from bricktape.functions.dates import is_weekday
from bricktape.storage.scratch import checkpoint


def business_days(
    spark: SparkSession, window: DateWindow, output_col: str
) -> DataFrame:
    """Return one row per weekday (Monday to Friday) in the date window."""
    day = F.date_add(F.lit(window.start), F.col("id").cast("int"))
    days = spark.range(window.days, numPartitions=1).select(day.alias(output_col))
    return days.filter(is_weekday(output_col))


def find_missing_days(df: DataFrame, entity_col: str, date_col: str) -> DataFrame:
    """Return the (entity, day) pairs where the entity has no row but another entity does.

    Reads ``df`` once and generates only the gaps, avoiding a cross join of entities and days.
    """
    days_by_entity = checkpoint(
        df.groupBy(entity_col).agg(F.collect_set(date_col).alias("_present"))
    )
    all_days = days_by_entity.select(F.explode("_present").alias(date_col)).distinct()
    calendar = all_days.agg(F.collect_list(date_col)).scalar()
    return days_by_entity.select(
        entity_col, F.explode(F.array_except(calendar, "_present")).alias(date_col)
    )


def with_daily_aggregates(
    df: DataFrame, panel: DataFrame, date_col: str, **aggregates
) -> DataFrame:
    """Join daily aggregates of ``panel`` onto ``df``, broadcast to avoid shuffling ``df``."""
    daily_stats = panel.groupBy(date_col).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return df.join(F.broadcast(daily_stats), date_col)


def with_leave_one_out_mean(
    df: DataFrame, panel: DataFrame, date_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the daily mean of ``value_col`` over all other entities, or null if there are none.

    ``df`` must be a subset of ``panel`` with non-null values.
    """
    totals_df = with_daily_aggregates(
        df, panel, date_col, _sum=F.sum(value_col), _count=F.count(value_col)
    )
    leave_one_out_mean = F.try_divide(
        F.col("_sum") - F.col(value_col), F.col("_count") - 1
    )
    return totals_df.select(*df.columns, leave_one_out_mean.alias(output_col))
