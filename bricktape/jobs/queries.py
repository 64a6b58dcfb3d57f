"""Trial runs of the batch jobs.

Each function runs a job on the sources in a data directory, writes to a new temporary directory
under the session's checkpoint directory, and returns the job's output. Production tables are not
modified.
"""

from collections.abc import Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bricktape import schemas
from bricktape.dataset import Dataset
from bricktape.jobs import staging
from bricktape.jobs.dashboard import build_dashboard, read_panels
from bricktape.jobs.feed import load_feed, read_live_sales
from bricktape.jobs.publish import (
    publish_staged,
    read_published_tables,
    summarize_tables,
    upsert_meta,
)
from bricktape.jobs.quality import run_quality
from bricktape.jobs.refresh import Refresh
from bricktape.layout import OutputFolder
from bricktape.quality.history import QualityHistory
from bricktape.session import run_concurrently
from bricktape.storage.scratch import create_temp_dir

# Arrival-time cutoffs for the replayed feed loads. A final load then runs with no cutoff.
FEED_LOAD_TIMES = (datetime(2017, 9, 16, tzinfo=UTC), datetime(2017, 11, 1, tzinfo=UTC))
BACKFILL_START = date(2017, 9, 1)

_STAGE_REPORT = schemas.TableSpec(
    "stages", {"stage_no": "int", "stage": "string", "rows_written": "bigint"}
)


def ingest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the price files as one validated bar per watchlist ticker and day."""
    out = _create_trial_folder(spark)
    _stage_prices(Dataset(spark, data_dir), out)
    return _read_staged(spark, out, schemas.DAILY_PRICES)


def ingest_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the company dimension from the export and the watchlist."""
    out = _create_trial_folder(spark)
    _stage_companies(Dataset(spark, data_dir), out)
    return _read_staged(spark, out, schemas.COMPANIES)


def ingest_property_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the sales export as one row per market sale."""
    out = _create_trial_folder(spark)
    _stage_sales(Dataset(spark, data_dir), out)
    return _read_staged(spark, out, schemas.PROPERTY_SALES)


def sales_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the sales and return the lineage record of rows read, kept and dropped."""
    out = _create_trial_folder(spark)
    _stage_sales(Dataset(spark, data_dir), out)
    return staging.get_staged_snapshot(spark, out.staging, schemas.PROPERTY_SALES).read(
        schemas.LOAD_META.name
    )


def derive_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the bars, then derive each ticker's daily returns and moving averages."""
    out = _create_trial_folder(spark)
    _stage_returns(Dataset(spark, data_dir), out)
    return _read_staged(spark, out, schemas.DAILY_RETURNS)


def upsert_load_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert this load's lineage into a copy of the dataset's ``load_meta`` and store it."""
    data = Dataset(spark, data_dir)
    return upsert_meta(
        data.lineage,
        _create_trial_folder(spark).warehouse,
        stored=data.recorded_lineage,
    )


def publish_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and publish all five tables, and return a summary of the published data."""
    out = _stage_and_publish(Dataset(spark, data_dir))
    return summarize_tables(read_published_tables(spark, out.warehouse))


def quality_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the tables, append a quality run to the history and return its scorecard."""
    data = Dataset(spark, data_dir)
    out = _stage_and_publish(data)
    history = QualityHistory(spark, out.history, earlier=data.history)
    run = run_quality(out.warehouse, history)
    return history.results(run.run_id).drop("run_id", "table_name", "description")


def dashboard_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the tables, write the dashboard dataset and return its data points."""
    out = _stage_and_publish(Dataset(spark, data_dir))
    build_dashboard(spark, out.warehouse, out.dashboard)
    return read_panels(spark, out.dashboard)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all seven batch stages and return the number of rows written by each."""
    options = Dataset(spark, data_dir).options
    progress = Refresh(
        spark, data_dir, _create_trial_folder(spark).root, options
    ).run_all()
    rows = [
        {"stage_no": stage_no, "stage": stage, "rows_written": rows_written}
        for stage_no, (stage, rows_written) in enumerate(
            progress.rows_written.items(), start=1
        )
    ]
    return _STAGE_REPORT.of_rows(spark, rows)


def feed_full_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the live sales table from the entire feed."""
    data = Dataset(spark, data_dir)
    store_path = create_temp_dir(spark, "feed")
    load_feed(
        data.source(schemas.SALES_FEED), store_path, full=True, options=data.options
    )
    return read_live_sales(spark, store_path).drop("load_no")


def feed_incremental_load(
    spark: SparkSession, data_dir: str, load_times: Sequence[datetime] = FEED_LOAD_TIMES
) -> DataFrame:
    """Return the live sales after incremental loads as of ``load_times`` and a final catch-up."""
    store_path = _replay_feed(Dataset(spark, data_dir), load_times)
    return read_live_sales(spark, store_path).drop("load_no")


def feed_backfill_since(
    spark: SparkSession, data_dir: str, since: date = BACKFILL_START
) -> DataFrame:
    """Return the live sales after a backfill, flagging the late arrivals added as ``recovered``."""
    data = Dataset(spark, data_dir)
    store_path = _replay_feed(data, FEED_LOAD_TIMES)
    backfill = load_feed(
        data.source(schemas.SALES_FEED), store_path, since=since, options=data.options
    )
    is_recovered = F.col("load_no") == backfill.load_no
    return (
        read_live_sales(spark, store_path)
        .withColumn("recovered", is_recovered)
        .drop("load_no")
    )


def _create_trial_folder(spark: SparkSession) -> OutputFolder:
    return OutputFolder(create_temp_dir(spark, "trial"))


def _read_staged(
    spark: SparkSession, out: OutputFolder, spec: schemas.TableSpec
) -> DataFrame:
    return staging.get_staged_snapshot(spark, out.staging, spec).read(spec.name)


def _stage_prices(data: Dataset, out: OutputFolder) -> None:
    lines = data.source(schemas.PRICE_FILES)
    watchlist = data.source(schemas.WATCHLIST)
    staging.ingest_prices(lines, watchlist, out.staging, data.options)


def _stage_returns(data: Dataset, out: OutputFolder, min_bars: int = 1) -> None:
    _stage_prices(data, out)
    staging.derive_returns(data.spark, out.staging, min_bars=min_bars)


def _stage_companies(data: Dataset, out: OutputFolder) -> None:
    export = data.source(schemas.COMPANY_EXPORT)
    watchlist = data.source(schemas.WATCHLIST)
    staging.ingest_companies(export, watchlist, out.staging, data.options)


def _stage_sales(data: Dataset, out: OutputFolder) -> None:
    staging.ingest_sales(data.source(schemas.ROLLING_SALES), out.staging, data.options)


def _stage_and_publish(data: Dataset) -> OutputFolder:
    """Stage and publish all tables in a temporary directory.

    Unlike a production load, a trial run allows zero bars because it overwrites no tables.
    """
    out = _create_trial_folder(data.spark)
    stages = (partial(_stage_returns, min_bars=0), _stage_companies, _stage_sales)
    run_concurrently(data.spark, *(partial(stage, data, out) for stage in stages))
    publish_staged(data.spark, out.staging, out.warehouse)
    return out


def _replay_feed(data: Dataset, load_times: Sequence[datetime]) -> str:
    feed = data.source(schemas.SALES_FEED)
    store_path = create_temp_dir(data.spark, "feed")
    for load_time in load_times:
        load_feed(
            feed.filter(F.col("arrived_at") < load_time),
            store_path,
            options=data.options,
        )
    load_feed(feed, store_path, options=data.options)
    return store_path
