"""Append-only history of quality runs: run headers, check results and exceptions for review.

Each of the three tables is a Parquet directory partitioned by ``run_id``, so writing or reading a
run touches only its own files. A run writes its exceptions and results first and its header last,
as the commit marker. An interrupted run is therefore never reported, and its id is never reused.
Files outside the partitions, such as an imported history, are also read.
"""

import logging
import re
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial, reduce
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from bricktape.cleaning.lineage import UNKNOWN_DATA
from bricktape.quality.framework import (
    FAIL,
    PASS,
    WARN,
    Check,
    Evaluation,
    Tables,
    evaluate_checks,
)
from bricktape.schemas import DQ_EXCEPTIONS, DQ_RESULTS, DQ_RUNS, TableSpec
from bricktape.session import run_concurrently
from bricktape.storage import files
from bricktape.storage.scratch import checkpoint

log = logging.getLogger(__name__)

_TABLES = (DQ_EXCEPTIONS, DQ_RESULTS, DQ_RUNS)
_RUN_PARTITION_PATTERN = re.compile(r"run_id=(\d+)")

# Maps each session to the history root backing its views and a callback that refreshes them.
_listeners: WeakKeyDictionary[SparkSession, tuple[str, Callable[[], object]]] = (
    WeakKeyDictionary()
)


@dataclass(frozen=True)
class QualityRun:
    """A finished run and its results, one per declared check."""

    run_id: int
    results: Sequence[Row]

    @property
    def failed_checks(self) -> list[str]:
        return sorted(
            result.check_id for result in self.results if result.status == FAIL
        )

    @property
    def exception_count(self) -> int:
        return sum(result.rows_failed for result in self.results)


@dataclass(frozen=True)
class QualityHistory:
    """Quality run history stored under ``root``. A table that doesn't exist yet reads as empty.

    It may extend an ``earlier`` history stored elsewhere, which is read in place and never written.
    Each table can be read in full, including rows from unfinished runs, or for a single run.
    """

    spark: SparkSession
    root: str
    earlier: "QualityHistory | None" = None

    def runs(self, run_id: int | None = None) -> DataFrame:
        return self._read(DQ_RUNS, run_id)

    def results(self, run_id: int | None = None) -> DataFrame:
        return self._read(DQ_RESULTS, run_id)

    def exceptions(self, run_id: int | None = None) -> DataFrame:
        return self._read(DQ_EXCEPTIONS, run_id)

    def tables(self) -> dict[str, DataFrame]:
        return {spec.name: self._read(spec, None) for spec in _TABLES}

    def next_run_id(self) -> int:
        """Return an id greater than that of any run started in this history, finished or not."""
        used_ids = [
            run_id for spec in _TABLES for run_id in self._run_ids(self._path(spec))
        ]
        return 1 + max(used_ids or [0, _get_max_run_id(self.tables().values()) or 0])

    def of_latest_run(self, spec: TableSpec, version: str | None = None) -> DataFrame:
        """Read a table for the latest finished run, or for the latest that checked ``version``."""
        runs_dir = self._scored_folder(version) if version else self._path(DQ_RUNS)
        for run_id in self._run_ids(runs_dir):
            file_names = files.list_names(self.spark, self._run_path(DQ_RUNS, run_id))
            if any(name.endswith(".parquet") for name in file_names):
                return self._read(spec, run_id)
        imported_id = None if version else _get_max_run_id([self.runs()])
        return (
            spec.empty(self.spark)
            if imported_id is None
            else self._read(spec, imported_id)
        )

    def finished_run(self, run_id: int) -> QualityRun | None:
        """Return the run with this id, or None if it is unfinished or was never started."""
        if self.runs(run_id).isEmpty():
            return None
        return QualityRun(run_id, self.results(run_id).collect())

    def record_run(
        self,
        tables: Tables,
        checks: Sequence[Check],
        *,
        data_source: str = UNKNOWN_DATA,
        run_id: int | None = None,
        versions: Iterable[str] = (),
    ) -> QualityRun:
        """Evaluate the checks and append the run. Executors write exceptions directly to storage.

        ``versions`` identifies the stored table versions that were checked. A record key may refer
        to a different record after a reload, so the run's flags apply only to those versions.
        """
        run_id = run_id or self.next_run_id()
        run_at = datetime.now(UTC).isoformat(timespec="seconds")
        evaluation = evaluate_checks(tables, checks)

        def write_partition(spec: TableSpec, df: DataFrame) -> DataFrame:
            conformed_df = spec.conform(df.withColumn("run_id", F.lit(run_id)))
            conformed_df.drop("run_id").write.parquet(self._run_path(spec, run_id))
            return self._read(spec, run_id)

        exceptions, populations = run_concurrently(
            self.spark,
            partial(write_partition, DQ_EXCEPTIONS, evaluation.exceptions),
            partial(checkpoint, evaluation.populations),
        )
        scorecard = Evaluation(checks, exceptions, populations).scorecard()
        results = write_partition(DQ_RESULTS, scorecard).collect()
        for version in versions:
            marker_path = files.join(self._scored_folder(version), f"run_id={run_id}")
            files.create_text(self.spark, marker_path, run_at)
        header = {"run_id": run_id, "run_at": run_at, "data_source": data_source}
        write_partition(
            DQ_RUNS, DQ_RUNS.of_rows(self.spark, [header | _count_statuses(results)])
        )
        for result in results:
            _log_result(result)
        watched_root, refresh_views = _listeners.get(self.spark, (None, None))
        if watched_root == files.qualify_path(self.spark, self.root):
            refresh_views()
        return QualityRun(run_id, results)

    def keep_views_current(self, refresh_views: Callable[[], object]) -> None:
        """Register a callback to invoke whenever the session finishes a run in this history.

        Replaces any callback already registered for the session.
        """
        _listeners[self.spark] = (
            files.qualify_path(self.spark, self.root),
            refresh_views,
        )

    def _path(self, spec: TableSpec) -> str:
        return files.join(self.root, f"{spec.name}.parquet")

    def _run_path(self, spec: TableSpec, run_id: int) -> str:
        return files.join(self._path(spec), f"run_id={run_id}")

    def _scored_folder(self, version: str) -> str:
        return files.join(self.root, "dq_scored", version)

    def _run_ids(self, directory: str) -> list[int]:
        """List the run ids found in a directory, latest first."""
        matches = map(
            _RUN_PARTITION_PATTERN.fullmatch, files.list_names(self.spark, directory)
        )
        return sorted((int(match[1]) for match in matches if match), reverse=True)

    def _read(self, spec: TableSpec, run_id: int | None) -> DataFrame:
        if run_id is not None and files.exists(
            self.spark, self._run_path(spec, run_id)
        ):
            return self._partitions(spec, [run_id])
        df = reduce(
            DataFrame.unionByName, self._parts(spec) or [spec.empty(self.spark)]
        )
        return df if run_id is None else df.filter(F.col("run_id") == run_id)

    def _parts(self, spec: TableSpec) -> list[DataFrame]:
        path = self._path(spec)
        dfs = self.earlier._parts(spec) if self.earlier else []
        if files.is_file(self.spark, path):
            imported = [path]
        else:
            names = files.list_names(self.spark, path)
            imported = [
                files.join(path, n) for n in names if not n.startswith(("run_id=", "_"))
            ]
        if imported:
            reader = self.spark.read.schema(spec.ddl)
            dfs.append(reader.parquet(*imported, recursiveFileLookup=True))
        if run_ids := self._run_ids(path):
            dfs.append(self._partitions(spec, run_ids))
        return dfs

    def _partitions(self, spec: TableSpec, run_ids: Sequence[int]) -> DataFrame:
        reader = self.spark.read.schema(spec.ddl).option("basePath", self._path(spec))
        return spec.conform(
            reader.parquet(*(self._run_path(spec, run_id) for run_id in run_ids))
        )


def _get_max_run_id(tables: Iterable[DataFrame]) -> int | None:
    run_ids = reduce(DataFrame.union, (table.select("run_id") for table in tables))
    return run_ids.agg(F.max("run_id")).first()[0]


def _count_statuses(results: Sequence[Row]) -> dict[str, int]:
    status_counts = Counter(result.status for result in results)
    return {
        "checks_run": len(results),
        "checks_passed": status_counts[PASS],
        "checks_warned": status_counts[WARN],
        "checks_failed": status_counts[FAIL],
    }


def _log_result(result: Row) -> None:
    log.log(
        logging.INFO if result.status == PASS else logging.WARNING,
        "%(status)s %(check_id)s: %(rows_failed)d of %(rows_checked)d failed, "
        "pass rate %(pass_rate).4f against %(threshold).4f",
        result.asDict(),
    )
