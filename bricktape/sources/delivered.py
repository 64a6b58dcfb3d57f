"""Readers for raw CSV and JSON source files.

Each reader returns the same schema as the source's Parquet table, so the cleaning rules are
independent of the input format.
"""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from bricktape.functions.columns import all_of
from bricktape.operators.joins import Lookup
from bricktape.quality.guardrails import GuardrailError
from bricktape.schemas import (
    COMPANY_EXPORT,
    PRICE_FILES,
    ROLLING_SALES,
    SALES_FEED,
    TableSpec,
)
from bricktape.storage.scratch import store_measured

PRICE_FILE_PATTERN = "*.[uU][sS].[tT][xX][tT]"

# Maps price file header fields to column names.
PRICE_FILE_HEADER = {
    "Date": "trade_date",
    "Open": "open_price",
    "High": "high_price",
    "Low": "low_price",
    "Close": "close_price",
    "Volume": "volume",
    "OpenInt": "open_int",
}

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # Fail on a header mismatch instead of reading fields by position.
    "enforceSchema": False,
    # Use a sentinel that never occurs, so "" stays an empty string and only missing values are null.
    "nullValue": "\u0000",
}

_SPLIT_KEY = ["_file", "_split_start"]
_CORRUPT_RECORD_COLUMN = "_misshapen"
# The lower 33 bits of monotonically_increasing_id hold the row index within a task.
_ROWS_PER_TASK = 1 << 33


def normalize_header(name: str) -> str:
    """Normalize a header, e.g. ``' SALE PRICE '`` or ``'Sale-Price'`` to ``sale_price``."""
    return re.sub(r"[\s-]+", "_", name.strip().lower())


def read_price_files(
    spark: SparkSession, folder: str, *, glob_pattern: str = PRICE_FILE_PATTERN
) -> DataFrame:
    """Read all per-ticker price files in ``folder``. Unparseable fields become null.

    ``line_id`` increases by file path and position in the file, but is not consecutive. Unlike a
    row number it needs no materialization, so a date filter can drop rows as they are read.
    """
    schema = ", ".join(
        f"{header} {PRICE_FILES.columns[name]}"
        for header, name in PRICE_FILE_HEADER.items()
    )
    raw_df = spark.read.csv(folder, schema, pathGlobFilter=glob_pattern, **_CSV_OPTIONS)
    # Spark percent-encodes file names but leaves plus signs unescaped.
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    fields = [F.col(header).alias(name) for header, name in PRICE_FILE_HEADER.items()]
    # One row per input split, so this is no larger than the list Spark uses to plan the scan.
    splits = raw_df.select(*_split_columns()).distinct()
    split_ranks = splits.withColumn(
        "_rank", F.row_number().over(Window.orderBy(*_SPLIT_KEY)).cast("bigint")
    )
    task_row_index = (F.monotonically_increasing_id() % _ROWS_PER_TASK).alias(
        "_counter"
    )
    indexed_df = raw_df.select(
        file_name.alias("file_name"), *fields, *_split_columns(), task_row_index
    )
    line_id = (F.col("_rank") - 1) * _ROWS_PER_TASK + F.col("_counter") + 1
    ranked_df = Lookup(split_ranks, _SPLIT_KEY, salts=1).attach_to(indexed_df)
    return PRICE_FILES.conform(ranked_df.withColumn("line_id", line_id))


def read_company_export(
    spark: SparkSession, path: str, *, multiline: bool = False
) -> DataFrame:
    """Read each company's symbol, name, sector and market cap, numbered in file order."""
    return _read_export(
        spark, path, COMPANY_EXPORT, {"company_name": "name"}, multiline
    )


def read_sales_export(
    spark: SparkSession, path: str, *, multiline: bool = False
) -> DataFrame:
    """Read the property sales export (file or directory), keeping amounts and dates as strings."""
    return _read_export(spark, path, ROLLING_SALES, {}, multiline)


def read_csv_table(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a manually maintained CSV. Fields may contain newlines, so one task reads each file."""
    raw_df = spark.read.csv(path, multiLine=True, **_CSV_OPTIONS)
    header, expected_headers = (
        {name: name for name in names} for names in (raw_df.columns, spec.columns)
    )
    return raw_df.select(*_cast_fields(header, path, spec, expected_headers))


def read_feed_pages(
    spark: SparkSession,
    folder: str,
    *,
    multiline: bool = False,
    stream_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the live feed's JSON pages as a batch, or as a stream if ``stream_options`` is given.

    A page contains one record or array of records per line, or a single multiline array if
    ``multiline`` is set. Ingestion adds ``record_id`` and ``arrived_at`` to every record. All
    fields are read as strings and missing fields are null. Malformed JSON or missing ingestion
    metadata fails the job.
    """
    reader = (
        spark.read
        if stream_options is None
        else spark.readStream.options(**stream_options)
    )
    string_schema = ", ".join(f"{name} string" for name in SALES_FEED.columns)
    raw_df = reader.schema(string_schema).json(
        folder, multiLine=multiline, mode="FAILFAST"
    )
    required_metadata = {
        name: F.coalesce(
            name, F.raise_error(f"a record under {folder} lacks its {name}")
        )
        for name in ("record_id", "arrived_at")
    }
    return SALES_FEED.conform(raw_df.withColumns(required_metadata))


def _read_export(
    spark: SparkSession,
    path: str,
    spec: TableSpec,
    header_overrides: Mapping[str, str],
    multiline: bool,
) -> DataFrame:
    """Read a CSV export and assign each record a sequential ``row_id``.

    ``header_overrides`` maps column names to source headers where the two differ.

    ``multiline`` allows newlines in quoted fields but limits parallelism to one task per file.
    Without it, every newline ends a record, leaving multiline records with too few fields.
    Any record whose field count differs from the header's fails the job.
    """
    # Spark only validates field counts with column pruning disabled, but its header check then
    # rejects unnamed columns. Read headers as data rows and detect them here instead.
    reader = spark.read.options(
        **_CSV_OPTIONS | {"header": False, "enforceSchema": True},
        multiLine=multiline,
        columnPruning=False,
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
    )
    raw_df = reader.csv(path)
    header = (raw_df.first() or Row(_c0=None)).asDict()
    expected_headers = {name: name for name in spec.columns if name != "row_id"} | dict(
        header_overrides
    )
    fields = _cast_fields(header, path, spec, expected_headers)
    is_header = all_of(
        F.lower(c).eqNullSafe(F.lower(F.lit(name))) for c, name in header.items()
    )
    parsed_df = reader.csv(
        path, raw_df.schema.add(_CORRUPT_RECORD_COLUMN, "string")
    ).select(
        *fields,
        *_split_columns(),
        F.monotonically_increasing_id().alias("_counter"),
        is_header.alias("_is_header"),
        F.left(_CORRUPT_RECORD_COLUMN, F.lit(80)).alias(_CORRUPT_RECORD_COLUMN),
    )
    materialized_df, metrics = store_measured(
        parsed_df,
        F.count(_CORRUPT_RECORD_COLUMN).alias("misshapen"),
        F.min(_CORRUPT_RECORD_COLUMN).alias("example"),
    )
    if metrics.misshapen:
        hint = (
            "" if multiline else "; if quoted fields hold line breaks, use --multiline"
        )
        message = (
            f"{metrics.misshapen} records don't have the header's number of fields"
        )
        raise GuardrailError(path, f"{message}, such as {metrics.example!r}{hint}")
    return spec.conform(_with_record_number(materialized_df, "row_id"))


def _cast_fields(
    header: Mapping[str, str | None],
    path: str,
    spec: TableSpec,
    expected_headers: Mapping[str, str],
) -> list[Column]:
    """Resolve columns by normalized header and cast them. Values that fail the cast become null."""
    columns_by_header = {
        normalize_header(header_name or ""): column
        for column, header_name in header.items()
    }
    if missing := [
        header_name
        for header_name in expected_headers.values()
        if header_name not in columns_by_header
    ]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return [
        F.col(f"`{columns_by_header[header_name]}`")
        .try_cast(spec.columns[name])
        .alias(name)
        for name, header_name in expected_headers.items()
    ]


def _split_columns() -> list[Column]:
    metadata_cols = "_metadata.file_path", "_metadata.file_block_start"
    return [
        F.col(column).alias(name) for column, name in zip(metadata_cols, _SPLIT_KEY)
    ]


def _with_record_number(df: DataFrame, output_col: str) -> DataFrame:
    """Number materialized records from 1, ordered by file path and position in the file.

    A task reads each input split sequentially, so its counter orders the records within a split.
    Offsetting by the row counts of all earlier splits makes the numbering independent of split
    boundaries, and therefore deterministic for the same input files.
    """
    is_first_split = F.col("_split_start") == 0
    split_stats = df.groupBy(*_SPLIT_KEY).agg(
        (F.count("*") - is_first_split.cast("int")).alias("_records"),
        F.max("_counter").alias("_last_counter"),
        (is_first_split & ~F.min_by("_is_header", "_counter")).alias("_other_header"),
    )
    cumulative_count = F.sum("_records").over(Window.orderBy(*_SPLIT_KEY))
    split_offsets = split_stats.withColumn(
        "_shift", cumulative_count - F.col("_last_counter")
    )
    mismatched_file = F.min(F.when(F.col("_other_header"), F.col("_file"))).alias(
        "odd_file"
    )
    lookup = Lookup(split_offsets, _SPLIT_KEY, also_measure=[mismatched_file], salts=1)
    if lookup.measured.odd_file:
        raise GuardrailError(
            lookup.measured.odd_file, "its header differs from the other files'"
        )
    joined_df = lookup.attach_to(df.filter(~F.col("_is_header")))
    return joined_df.withColumn(output_col, F.col("_counter") + F.col("_shift"))
