"""Live feed reliability: reconciliation against the export and late-arrival metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bricktape.functions.dates import to_utc_date
from bricktape.functions.real_estate import sale_month
from bricktape.schemas import LIVE_SALES


def reconcile_with_export(sales: DataFrame, feed_sales: DataFrame) -> DataFrame:
    """Count the distinct sales found in both sources or in only one, per month and borough."""
    key = LIVE_SALES.key
    combined_df = sales.select(*key, F.lit(True).alias("exported")).unionByName(
        feed_sales.select(*key, F.lit(False).alias("exported"))
    )
    in_export = F.col("in_export")
    in_feed = F.col("in_feed")
    return (
        combined_df.groupBy(*key)
        .agg(
            F.bool_or("exported").alias("in_export"),
            (~F.bool_and("exported")).alias("in_feed"),
        )
        .groupBy(sale_month(), "borough")
        .agg(
            F.count_if(in_export & in_feed).alias("in_both"),
            F.count_if(~in_feed).alias("export_only"),
            F.count_if(~in_export).alias("feed_only"),
        )
    )


def summarise_late_arrivals(feed_sales: DataFrame) -> DataFrame:
    """Summarise lag per arrival day and count the records a daily incremental load would miss.

    Such a load only fetches sales on or after the high-water mark (``mark``), the latest sale date
    seen on earlier days. The unpartitioned window is safe because it sees only one row per day.
    """
    arrival_day = to_utc_date("arrived_at").alias("arrival_day")
    records = feed_sales.select("record_id", arrival_day, "sale_date").distinct()
    prior_days_window = Window.orderBy("arrival_day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    high_water_marks = (
        records.groupBy("arrival_day")
        .agg(F.max("sale_date").alias("latest"))
        .select("arrival_day", F.max("latest").over(prior_days_window).alias("mark"))
    )
    lag_days = F.datediff("arrival_day", "sale_date")
    return (
        records.join(F.broadcast(high_water_marks), "arrival_day")
        .groupBy("arrival_day")
        .agg(
            F.count("*").alias("records"),
            F.avg(lag_days).alias("avg_lag_days"),
            F.max(lag_days).alias("max_lag_days"),
            F.max("mark").alias("mark"),
            F.count_if(F.col("sale_date") < F.col("mark")).alias("behind_mark"),
        )
    )
