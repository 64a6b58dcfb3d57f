"""Export all dashboard data as a single JSON dataset."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bricktape.jobs.publish import read_published_tables, row_counts
from bricktape.plans.dashboard import CAPTION_PANEL, build_caption, build_panels
from bricktape.schemas import (
    COMPANIES,
    DAILY_PRICES,
    DAILY_RETURNS,
    LOAD_META,
    PROPERTY_SALES,
)
from bricktape.session import run_concurrently
from bricktape.storage.snapshots import Snapshot

log = logging.getLogger(__name__)

_DATASET_DIR = "dataset"


def build_dashboard(spark: SparkSession, warehouse: str, output: str) -> int:
    """Overwrite the dashboard dataset under ``output`` and return its number of data points."""
    tables = read_published_tables(spark, warehouse)
    bars = tables[DAILY_PRICES.name]
    load_meta = tables[LOAD_META.name]
    panels = build_panels(
        tables[COMPANIES.name],
        bars,
        tables[DAILY_RETURNS.name],
        tables[PROPERTY_SALES.name],
        load_meta,
    )
    dataset = panels.unionByName(
        build_caption(bars, load_meta), allowMissingColumns=True
    )
    snapshot = Snapshot.current(spark, output)
    snapshot.publish({_DATASET_DIR: snapshot.draft(_DATASET_DIR, dataset, "json")})
    output_count, input_counts = run_concurrently(
        spark, read_panels(spark, output).count, partial(row_counts, tables)
    )
    log.info(
        "dashboard: %d published rows in, %d figures out",
        sum(input_counts.values()),
        output_count,
    )
    return output_count


def read_panels(spark: SparkSession, output: str) -> DataFrame:
    """Read the panel data points from the latest dataset under ``output``."""
    panels = (
        Snapshot.current(spark, output)
        .read(_DATASET_DIR)
        .filter(F.col("panel") != CAPTION_PANEL)
    )
    return panels.select("panel", "series", "point", "amount")


def read_caption(spark: SparkSession, output: str) -> DataFrame:
    """Read the date range and demo flag from the latest dataset under ``output``."""
    caption = (
        Snapshot.current(spark, output)
        .read(_DATASET_DIR)
        .filter(F.col("panel") == CAPTION_PANEL)
    )
    return caption.select("first_date", "last_date", "is_demo")
