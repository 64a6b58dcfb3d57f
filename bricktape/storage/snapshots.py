"""Atomically replace one or more tables using the write-audit-publish pattern.

Data is staged in a new directory, invisible to readers, where the job can validate it. Publishing
commits a small versioned JSON manifest listing the new version's directories, and readers use the
latest manifest. If a job stops before committing, the previous version stays current and the job
is safe to rerun.
"""

import json
import uuid
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from bricktape.storage import files


class VersionLog:
    """An append-only log of versioned JSON files. The highest version is current."""

    def __init__(self, spark: SparkSession, log_dir: str):
        self._spark = spark
        self._folder = log_dir

    def latest(self) -> tuple[int, dict]:
        """Return the latest version and its entry, or ``(0, {})`` if the log is empty."""
        file_names = files.list_names(self._spark, self._folder)
        if not file_names:
            return 0, {}
        version = int(file_names[-1].removesuffix(".json"))
        return version, json.loads(files.read_text(self._spark, self._path(version)))

    def record(self, version: int, entry: dict) -> None:
        """Commit ``version``. Raises ``FileExistsError`` if another writer committed it first."""
        files.create_text(self._spark, self._path(version), json.dumps(entry, indent=2))

    def append(self, entry: dict) -> None:
        """Commit ``entry`` as the next version."""
        self.record(self.latest()[0] + 1, entry)

    def _path(self, version: int) -> str:
        return files.join(self._folder, f"{version:012d}.json")


@dataclass(frozen=True)
class StoredTable:
    """A table's data directories (relative to the storage root), schema and file format.

    ``notes`` holds metadata recorded by the writer so that readers can avoid a table scan.
    """

    folders: list[str]
    schema: str
    format: str
    notes: dict[str, str] = field(default_factory=dict)

    @property
    def version(self) -> str:
        """An identifier for this version of the data, unique across all tables and loads."""
        return self.folders[-1]

    def followed_by(self, other: "StoredTable") -> "StoredTable":
        """Return this table with ``other`` appended, without rewriting any data files."""
        return replace(
            self, folders=self.folders + other.folders, notes=self.notes | other.notes
        )


@dataclass(frozen=True)
class Snapshot:
    """An immutable view of the tables under ``root``, unaffected by later commits."""

    spark: SparkSession
    root: str
    version: int
    tables: Mapping[str, StoredTable]

    @classmethod
    def current(cls, spark: SparkSession, root: str) -> "Snapshot":
        """Return the latest snapshot, or an empty one at version 0 if nothing is published yet."""
        version, manifest = _version_log(spark, root).latest()
        return cls(
            spark,
            root,
            version,
            {name: StoredTable(**metadata) for name, metadata in manifest.items()},
        )

    def read(self, name: str) -> DataFrame:
        """Read a table as of this snapshot."""
        if name not in self.tables:
            raise FileNotFoundError(
                f"no table {name} has been written under {self.root}"
            )
        return self.open(self.tables[name])

    def open(self, table: StoredTable) -> DataFrame:
        """Load a published or staged table as a DataFrame."""
        paths = [files.join(self.root, folder) for folder in table.folders]
        return self.spark.read.schema(table.schema).format(table.format).load(paths)

    def draft(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> StoredTable:
        """Stage ``df`` in a new directory that is invisible to readers until published."""
        folder = files.join(name, f"v{self.version + 1}-{uuid.uuid4().hex[:12]}")
        df.write.format(file_format).save(files.join(self.root, folder))
        schema = ", ".join(f"`{column}` {dtype}" for column, dtype in df.dtypes)
        return StoredTable([folder], schema, file_format)

    def publish(self, updated_tables: Mapping[str, StoredTable]) -> "Snapshot":
        """Atomically replace the given tables. Fails if this snapshot is no longer the latest."""
        tables = {**self.tables, **updated_tables}
        manifest = {name: asdict(table) for name, table in tables.items()}
        _version_log(self.spark, self.root).record(self.version + 1, manifest)
        return replace(self, version=self.version + 1, tables=tables)

    def append(self, name: str, staged: StoredTable) -> "Snapshot":
        """Append staged data to a table and publish the result."""
        existing = self.tables.get(name)
        return self.publish(
            {name: existing.followed_by(staged) if existing else staged}
        )

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted data directories. Delete them only when no job is running."""
        referenced_folders = {
            folder for table in self.tables.values() for folder in table.folders
        }
        all_folders = (
            files.join(name, folder)
            for name in self.tables
            for folder in files.list_names(self.spark, files.join(self.root, name))
        )
        return [
            files.join(self.root, folder)
            for folder in all_folders
            if folder not in referenced_folders
        ]


def _version_log(spark: SparkSession, root: str) -> VersionLog:
    return VersionLog(spark, files.join(root, "_versions"))
