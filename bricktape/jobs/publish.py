"""Publish the five warehouse tables atomically, so readers never see a partial load."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bricktape.jobs.staging import get_staged_snapshot
from bricktape.operators.dedupe import upsert
from bricktape.quality.guardrails import (
    enforce,
    enforce_known,
    enforce_spec,
    enforce_types,
    reconcile_row_counts,
)
from bricktape.schemas import (
    COMPANIES,
    DAILY_PRICES,
    DAILY_RETURNS,
    LOAD_META,
    PROPERTY_SALES,
    PUBLISHED_TABLES,
    TableSpec,
)
from bricktape.session import run_concurrently
from bricktape.storage.scratch import checkpoint
from bricktape.storage.snapshots import Snapshot, StoredTable


def publish_staged(spark: SparkSession, staging: str, warehouse: str) -> int:
    """Publish the staged tables and the sales lineage, and return their total row count."""
    tables = {
        spec.name: get_staged_snapshot(spark, staging, spec).read(spec.name)
        for spec in (COMPANIES, DAILY_PRICES, DAILY_RETURNS)
    }
    sales_snapshot = get_staged_snapshot(spark, staging, PROPERTY_SALES)
    tables |= {
        spec.name: sales_snapshot.read(spec.name)
        for spec in (PROPERTY_SALES, LOAD_META)
    }
    return publish(spark, tables, warehouse, expected_rows=row_counts(tables))


def publish(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    warehouse: str,
    *,
    expected_rows: Mapping[str, int] | None = None,
) -> int:
    """Atomically replace the five warehouse tables and return their total row count.

    Guardrails run on the written files, so they validate exactly what readers will see.
    """
    for spec in PUBLISHED_TABLES:
        enforce_types(tables[spec.name], spec)
    snapshot = Snapshot.current(spark, warehouse)

    def write_draft(spec: TableSpec) -> tuple[str, StoredTable]:
        # Sorting improves compression and lets filters on the key skip row groups.
        sorted_df = (
            tables[spec.name].select(*spec.columns).sortWithinPartitions(*spec.key)
        )
        return spec.name, snapshot.draft(spec.name, sorted_df)

    drafts = dict(
        run_concurrently(
            spark, *(partial(write_draft, spec) for spec in PUBLISHED_TABLES)
        )
    )
    written_counts = _validate_tables(
        spark, {name: snapshot.open(table) for name, table in drafts.items()}
    )
    for name, expected_count in (expected_rows or {}).items():
        reconcile_row_counts(
            f"publishing {name}", expected_count, written_counts[name], allow_drop=False
        )
    bar_count = written_counts[DAILY_PRICES.name]
    return_count = written_counts[DAILY_RETURNS.name]
    reconcile_row_counts(
        "published bars to published returns", bar_count, return_count, allow_drop=False
    )
    snapshot.publish(drafts)
    return sum(written_counts.values())


def upsert_meta(
    updates: DataFrame, warehouse: str, *, stored: DataFrame | None = None
) -> DataFrame:
    """Upsert rows into the warehouse's ``load_meta`` and return the outcome for each key.

    Pass ``stored`` to merge into a different set of existing rows, such as those of a load stored
    elsewhere.
    """
    name = LOAD_META.name
    snapshot = Snapshot.current(updates.sparkSession, warehouse)
    stored = snapshot.read(name) if stored is None else stored
    merged = checkpoint(upsert(stored, updates, LOAD_META.key))
    snapshot.publish({name: snapshot.draft(name, LOAD_META.conform(merged))})
    return merged


def read_published_tables(spark: SparkSession, warehouse: str) -> dict[str, DataFrame]:
    """Read the five published tables from the same snapshot, keyed by table name."""
    snapshot = Snapshot.current(spark, warehouse)
    return {spec.name: snapshot.read(spec.name) for spec in PUBLISHED_TABLES}


def summarize_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each published table's row count and, where applicable, its date range."""

    def summarize_table(spec: TableSpec) -> DataFrame:
        date_col = (
            F.col(spec.date_column) if spec.date_column else F.lit(None).cast("date")
        )
        return tables[spec.name].agg(
            F.lit(spec.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.min(date_col).alias("first_date"),
            F.max(date_col).alias("last_date"),
        )

    return reduce(DataFrame.unionByName, map(summarize_table, PUBLISHED_TABLES))


def row_counts(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    return dict(summarize_tables(tables).select("table_name", "row_count").collect())


def _validate_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> dict[str, int]:
    """Run column, uniqueness and foreign key checks concurrently; return row counts by table."""
    spec_checks = [
        partial(enforce_spec, tables[spec.name], spec) for spec in PUBLISHED_TABLES
    ]
    unique_id_checks = [
        partial(enforce, tables[spec.name], spec.name, unique=[spec.id_column])
        for spec in PUBLISHED_TABLES
        if spec.id_column
    ]
    foreign_key_checks = [
        partial(
            enforce_known,
            tables[spec.name],
            tables[COMPANIES.name],
            "ticker",
            spec.name,
        )
        for spec in (DAILY_PRICES, DAILY_RETURNS)
    ]
    results = run_concurrently(
        spark, *spec_checks, *unique_id_checks, *foreign_key_checks
    )
    return {spec.name: row_count for spec, row_count in zip(PUBLISHED_TABLES, results)}
