"""A table with one row per key, used as a sink for streaming upserts."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bricktape.operators.dedupe import keep_first
from bricktape.schemas import TableSpec
from bricktape.storage import files
from bricktape.storage.snapshots import Snapshot, StoredTable

_PRECEDENCE_COLUMN = "_precedence"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: upserts are appended, and reads deduplicate by key.

    Upserts are idempotent, and their cost depends on batch size rather than table size. Reads keep
    the latest row per key, or the row with the lowest value in the ``lowest_wins`` column if set.
    Once there are more than ``max_folders`` batches, the recent ones are compacted into one.
    """

    spark: SparkSession
    folder: str
    spec: TableSpec
    lowest_wins: str | None = None
    max_folders: int = 64

    def read(self) -> DataFrame:
        """Return the current row for each key, or an empty DataFrame before the first upsert."""
        snapshot = self._current()
        if self.spec.name not in snapshot.tables:
            return self.spec.empty(self.spark)
        return self._winners(snapshot, snapshot.tables[self.spec.name]).drop(
            _PRECEDENCE_COLUMN
        )

    def upsert(self, updates_df: DataFrame) -> None:
        """Atomically upsert ``updates_df``, which must contain at most one row per key."""
        name = self.spec.name
        snapshot = self._current()
        precedence = (
            F.col(self.lowest_wins) if self.lowest_wins else F.lit(-snapshot.version)
        )
        batch_df = self.spec.conform(updates_df).withColumn(
            _PRECEDENCE_COLUMN, precedence
        )
        snapshot = snapshot.append(name, snapshot.draft(name, batch_df))
        if len(snapshot.tables[name].folders) > self.max_folders:
            self._merge_recent(snapshot)

    def _current(self) -> Snapshot:
        return Snapshot.current(self.spark, files.join(self.folder, self.spec.name))

    def _merge_recent(self, snapshot: Snapshot) -> None:
        """Compact recent batches into one.

        Leading batches larger than all later ones combined are skipped to limit write amplification.
        """
        name = self.spec.name
        table = snapshot.tables[self.spec.name]
        sizes = [
            files.size(self.spark, files.join(snapshot.root, folder))
            for folder in table.folders
        ]
        split_index = 0
        while split_index < len(sizes) - 2 and sizes[split_index] > sum(
            sizes[split_index + 1 :]
        ):
            split_index += 1
        base = replace(table, folders=table.folders[:split_index])
        recent = replace(table, folders=table.folders[split_index:])
        compacted = snapshot.draft(name, self._winners(snapshot, recent))
        snapshot.publish({name: base.followed_by(compacted)})

    def _winners(self, snapshot: Snapshot, table: StoredTable) -> DataFrame:
        df = snapshot.open(table)
        return (
            df
            if len(table.folders) == 1
            else keep_first(df, self.spec.key, _PRECEDENCE_COLUMN)
        )
