"""Locate and read sources stored as Parquet tables or raw files."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bricktape.schemas import (
    COMPANY_EXPORT,
    PRICE_FILES,
    ROLLING_SALES,
    SALES_FEED,
    TableSpec,
)
from bricktape.sources import delivered
from bricktape.storage import files

_DELIVERED_READERS = {
    COMPANY_EXPORT.name: delivered.read_company_export,
    ROLLING_SALES.name: delivered.read_sales_export,
    SALES_FEED.name: delivered.read_feed_pages,
}


def find_source(spark: SparkSession, source_dir: str, spec: TableSpec) -> str:
    """Return the first existing path among ``<name>.parquet``, ``<name>.csv`` and ``<name>``."""
    for suffix in (".parquet", ".csv", ""):
        path = files.join(source_dir, spec.name + suffix)
        if files.exists(spark, path):
            return path
    raise FileNotFoundError(f"{source_dir} holds no source named {spec.name}")


def read_source(
    spark: SparkSession, path: str, spec: TableSpec, *, multiline: bool = False
) -> DataFrame:
    """Read a source with its declared schema, as Parquet if the path ends in ``.parquet``.

    ``multiline`` allows export records and feed pages to span multiple lines.
    """
    if _is_parquet(path):
        return spark.read.schema(spec.ddl).parquet(path)
    if spec.name == PRICE_FILES.name:
        return delivered.read_price_files(spark, path)
    if spec.name in _DELIVERED_READERS:
        return _DELIVERED_READERS[spec.name](spark, path, multiline=multiline)
    return delivered.read_csv_table(spark, path, spec)


def source_fingerprint(spark: SparkSession, path: str) -> str:
    """Hash file metadata to detect added, removed or modified files without opening them."""
    listing = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    metadata_hash = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return "{} files, {}".format(*listing.agg(F.count("*"), metadata_hash).first())


def stream_source(
    spark: SparkSession,
    path: str,
    spec: TableSpec,
    *,
    files_per_batch: int | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Stream files arriving at ``path``. Supports Parquet for any source and JSON for the feed."""
    options = {"maxFilesPerTrigger": str(files_per_batch)} if files_per_batch else {}
    is_parquet = _is_parquet(path)
    if files.is_file(spark, path):
        # File streams require a directory or glob, so express a single file as a glob.
        parent_dir, file_name = posixpath.split(path)
        path = files.join(parent_dir, f"{{{file_name}}}")
    if is_parquet:
        return spark.readStream.options(**options).schema(spec.ddl).parquet(path)
    if spec.name == SALES_FEED.name:
        return delivered.read_feed_pages(
            spark, path, multiline=multiline, stream_options=options
        )
    raise ValueError(f"{spec.name} can only be streamed from a path ending in .parquet")


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")
