"""Guardrails: validations that abort a load before an invalid table is published.

They work on any table and columns. ``count_violations`` only counts; the ``enforce`` functions
raise ``GuardrailError`` on a violation and log what passed.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from bricktape.functions.columns import any_null
from bricktape.operators.dedupe import anti_join, find_duplicate_keys
from bricktape.operators.joins import null_safe_join
from bricktape.schemas import TableSpec

log = logging.getLogger(__name__)

SAMPLE_ROWS = 3
SAMPLE_KEYS = 10


class GuardrailError(Exception):
    """Raised when a table violates a guardrail, aborting the job before the table is published."""

    def __init__(self, table: str, *errors: str):
        super().__init__(f"{table}: {'; '.join(errors)}")


def count_violations(
    df: DataFrame,
    *,
    min_rows: int | Column = 0,
    filled: Sequence[str] = (),
    unique: Sequence[str] = (),
) -> DataFrame:
    """Return one row with the total ``rows`` and each guardrail's violation count, in one scan.

    ``row_floor`` is the shortfall from ``min_rows``, ``no_nulls`` counts rows with a null in any
    ``filled`` column, and ``unique`` counts duplicates beyond the first row per key, treating
    nulls as equal.
    """
    row_count = F.count("*")
    distinct_key_count = F.count_distinct(F.struct(*unique)) if unique else row_count
    counts = df.agg(
        row_count.alias("rows"),
        F.count_if(any_null(filled)).alias("no_nulls"),
        (row_count - distinct_key_count).alias("unique"),
    )
    return counts.withColumn(
        "row_floor", F.greatest(F.lit(min_rows) - F.col("rows"), F.lit(0))
    )


def find_orphan_keys(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return the distinct ``key`` values in ``child`` that are missing from ``parent``."""
    return anti_join(child.select(key).distinct(), parent, [key])


def enforce(
    df: DataFrame,
    table: str,
    *,
    min_rows: int = 0,
    filled: Sequence[str] = (),
    unique: Sequence[str] = (),
    numeric: Sequence[str] = (),
) -> int:
    """Validate the table and return its row count, or raise one error listing all violations."""
    _enforce_columns_present(df, table, [*filled, *unique, *numeric])
    if non_numeric := [
        c for c in numeric if not isinstance(df.schema[c].dataType, NumericType)
    ]:
        raise GuardrailError(
            table,
            f"{len(non_numeric)} columns are not numeric: {', '.join(non_numeric)}",
        )

    counts = count_violations(
        df, min_rows=min_rows, filled=filled, unique=unique
    ).first()
    errors = []
    if counts.row_floor:
        errors.append(
            f"{counts.rows} rows, {counts.row_floor} short of the {min_rows} expected"
        )
    if counts.no_nulls:
        errors.append(
            f"{counts.no_nulls} rows lack a required field: {_count_nulls(df, filled)}"
        )
    if counts.unique:
        errors.append(
            f"{counts.unique} rows repeat a key ({', '.join(unique)}), "
            f"such as {_sample_duplicate_rows(df, unique)}"
        )
    if errors:
        raise GuardrailError(table, *errors)
    log.info(
        "%s passed its guardrails: %d rows (at least %d), filled %s, unique %s",
        table,
        counts.rows,
        min_rows,
        list(filled),
        list(unique),
    )
    return counts.rows


def enforce_types(df: DataFrame, spec: TableSpec) -> None:
    """Raise unless every declared column is present with its declared type. Reads no data."""
    _enforce_columns_present(df, spec.name, list(spec.columns))
    actual_types = dict(df.dtypes)
    mismatches = [
        f"column {name} is {actual_types[name]}, not {expected_type}"
        for name, expected_type in spec.columns.items()
        if actual_types[name] != expected_type
    ]
    if mismatches:
        raise GuardrailError(spec.name, *mismatches)


def enforce_spec(df: DataFrame, spec: TableSpec, *, min_rows: int = 0) -> int:
    """Enforce the spec's schema, required fields and unique key, and return the row count."""
    enforce_types(df, spec)
    return enforce(
        df, spec.name, min_rows=min_rows, filled=spec.required, unique=spec.key
    )


def enforce_known(child: DataFrame, parent: DataFrame, key: str, table: str) -> None:
    """Enforce referential integrity: every ``key`` value in ``child`` must exist in ``parent``."""
    orphans = find_orphan_keys(child, parent, key)
    if count := orphans.count():
        raise GuardrailError(
            table,
            f"{count} values of {key} have no parent row: {collect_sample_keys(orphans, key)}",
        )
    log.info("%s passed its guardrails: every %s has a parent row", table, key)


def reconcile_row_counts(
    step: str, rows_in: int, rows_out: int, *, allow_drop: bool = True
) -> int:
    """Log a step's input and output row counts and return the number of rows dropped.

    Raises if the step added rows, or dropped any when ``allow_drop`` is false.
    """
    dropped = rows_in - rows_out
    if dropped < 0:
        raise GuardrailError(step, f"{rows_in} rows grew by {-dropped} to {rows_out}")
    if dropped and not allow_drop:
        raise GuardrailError(step, f"{dropped} of {rows_in} rows were lost")
    drop_pct = 100 * dropped / rows_in if rows_in else 0.0
    log.info(
        "%s: %d rows in, %d out, %d dropped (%.1f%%)",
        step,
        rows_in,
        rows_out,
        dropped,
        drop_pct,
    )
    return dropped


def collect_sample_keys(df: DataFrame, key: str) -> list:
    """Collect the ``SAMPLE_KEYS`` lowest values of a column for use in a message."""
    return [row[key] for row in df.select(key).orderBy(key).take(SAMPLE_KEYS)]


def _enforce_columns_present(df: DataFrame, table: str, columns: Sequence[str]) -> None:
    if missing := [name for name in dict.fromkeys(columns) if name not in df.columns]:
        raise GuardrailError(
            table, f"{len(missing)} columns are missing: {', '.join(missing)}"
        )


def _count_nulls(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    counts = df.agg(
        *(F.count_if(F.col(name).isNull()).alias(name) for name in columns)
    ).first()
    return {
        name: null_count for name, null_count in counts.asDict().items() if null_count
    }


def _sample_duplicate_rows(df: DataFrame, key: Sequence[str]) -> list[dict]:
    duplicate_keys = (
        find_duplicate_keys(df, key).orderBy(*key).limit(SAMPLE_ROWS).select(*key)
    )
    rows = (
        null_safe_join(df, duplicate_keys, key, "left_semi")
        .orderBy(*key)
        .take(SAMPLE_ROWS)
    )
    return [row.asDict() for row in rows]
