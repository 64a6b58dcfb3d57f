"""Queries over data quality history. Reports only include finished runs (with a header row)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bricktape.operators.ordering import with_lag
from bricktape.quality.framework import FAIL, PASS, WARN

SAMPLES_PER_CHECK = 5


def filter_finished_runs(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Keep rows of finished runs. Spark broadcasts a small ``runs`` or splits skewed partitions."""
    return df.join(runs.select("run_id"), "run_id", "left_semi")


def worst_first() -> list[Column]:
    """Return sort keys: failures, warnings, then other statuses, each by ascending pass rate."""
    status_priority = (
        F.when(F.col("status") == FAIL, 0).when(F.col("status") == WARN, 1).otherwise(2)
    )
    return [status_priority, F.col("pass_rate"), F.col("check_id")]


def scorecard(run_results: DataFrame) -> DataFrame:
    """Rank a run's check results from worst to best."""
    rank = F.row_number().over(Window.partitionBy("run_id").orderBy(*worst_first()))
    return run_results.select(
        "check_id",
        rank.alias("worst_first"),
        "status",
        "dimension",
        "rows_checked",
        "rows_failed",
        (100 * F.col("pass_rate")).alias("pass_pct"),
        (100 * F.col("threshold")).alias("threshold_pct"),
    )


def summarise_by_dimension(run_results: DataFrame) -> DataFrame:
    """Aggregate a run's results by quality dimension, weighting all checks equally."""
    return run_results.groupBy("dimension").agg(
        F.count("*").alias("checks"),
        (100 * F.avg("pass_rate")).alias("avg_pass_pct"),
        F.count_if(F.col("status") != PASS).alias("not_passing"),
    )


def check_trend(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Compare each result with the most recent earlier result for the same check."""
    finished_results = results.join(runs, "run_id").select(
        "run_id",
        "check_id",
        "run_at",
        "rows_failed",
        (100 * F.col("pass_rate")).alias("pass_pct"),
        "status",
    )
    lagged = with_lag(
        finished_results, ["check_id"], ["run_id"], ["rows_failed", "status"], "before"
    )
    return lagged.select(
        *finished_results.columns,
        (F.col("rows_failed") - F.col("before.rows_failed")).alias("failed_change"),
        F.col("before.status").alias("previous_status"),
    )


def exception_samples(
    exceptions: DataFrame,
    max_samples: int = SAMPLES_PER_CHECK,
    *,
    leading: Sequence[Column] = ()
) -> DataFrame:
    """Return the top exceptions per run and check, ranked by ``leading`` then key, with totals."""
    group_cols = ["run_id", "check_id"]
    tiebreakers = ["record_key", F.asc_nulls_last("flagged_value")]
    window = Window.partitionBy(*group_cols).orderBy(*leading, *tiebreakers)
    # Spark also applies the row_number limit map-side, so large groups aren't shuffled in full.
    samples = exceptions.withColumn("sample_no", F.row_number().over(window)).filter(
        F.col("sample_no") <= max_samples
    )
    totals = exceptions.groupBy(*group_cols).agg(F.count("*").alias("total_flagged"))
    return samples.join(totals, group_cols).select(
        *group_cols, "sample_no", "record_key", "flagged_value", "total_flagged"
    )


def exception_history(runs: DataFrame, exceptions: DataFrame) -> DataFrame:
    """Return how often each record was flagged per check and its state over the last two runs."""
    previous_run_id = (
        runs.select("run_id").orderBy(F.desc("run_id")).limit(2).offset(1).scalar()
    )
    distinct_exceptions = exceptions.select(
        "check_id", "record_key", "run_id"
    ).distinct()
    history = (
        filter_finished_runs(distinct_exceptions, runs)
        .withColumn("in_previous", F.col("run_id") == previous_run_id)
        .groupBy("check_id", "record_key")
        .agg(
            F.count("*").alias("runs_flagged"),
            F.min("run_id").alias("first_run_id"),
            F.max("run_id").alias("last_run_id"),
            F.bool_or("in_previous").alias("in_previous"),
        )
    )
    in_latest = F.col("last_run_id") == _latest_run_id(runs)
    in_previous = F.col("in_previous")
    state = (
        F.when(in_latest & in_previous, "persisting")
        .when(in_latest, "new")
        .when(in_previous, "resolved")
        .otherwise("closed")
    )
    return history.withColumn("state", state).drop("in_previous")


def find_unfinished_runs(
    runs: DataFrame, results: DataFrame, exceptions: DataFrame
) -> DataFrame:
    """Count the orphaned rows of each run that stopped before writing its header row."""
    is_result = F.col("is_result")
    combined = results.select("run_id", F.lit(True).alias("is_result")).unionByName(
        exceptions.select("run_id", F.lit(False).alias("is_result"))
    )
    counts = combined.groupBy("run_id").agg(
        F.count_if(is_result).alias("result_rows"),
        F.count_if(~is_result).alias("exception_rows"),
    )
    after_latest = F.coalesce(F.col("run_id") > _latest_run_id(runs), F.lit(True))
    return counts.join(runs, "run_id", "left_anti").withColumn(
        "after_latest", after_latest
    )


def _latest_run_id(runs: DataFrame) -> Column:
    return runs.agg(F.max("run_id")).scalar()
