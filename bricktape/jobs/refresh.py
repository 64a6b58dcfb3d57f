"""Resumable end-to-end batch pipeline, from the sources to the dashboard."""

import hashlib
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from bricktape.dataset import Dataset
from bricktape.jobs.dashboard import build_dashboard
from bricktape.jobs.options import DEFAULT_OPTIONS, LoadOptions
from bricktape.jobs.publish import publish_staged
from bricktape.jobs.quality import run_quality
from bricktape.jobs.staging import (
    derive_returns,
    ingest_companies,
    ingest_prices,
    ingest_sales,
)
from bricktape.layout import OutputFolder
from bricktape.quality.catalog import CheckThresholds, standard_checks
from bricktape.quality.framework import Check
from bricktape.quality.history import QualityHistory
from bricktape.schemas import COMPANY_EXPORT, PRICE_FILES, ROLLING_SALES, WATCHLIST
from bricktape.sources.tables import find_source, source_fingerprint
from bricktape.storage.snapshots import VersionLog

log = logging.getLogger(__name__)

_SOURCES = (PRICE_FILES, COMPANY_EXPORT, ROLLING_SALES, WATCHLIST)
_CHECKS, _QUALITY_RUN = "checks", "quality_run"

# Stages in execution order, mapped to their dependencies (sources and upstream stages).
STAGES = {
    "ingest_prices": (PRICE_FILES.name, WATCHLIST.name),
    "ingest_companies": (COMPANY_EXPORT.name, WATCHLIST.name),
    "ingest_property_sales": (ROLLING_SALES.name,),
    "derive_daily_returns": ("ingest_prices",),
    "publish_tables": (
        "ingest_companies",
        "ingest_property_sales",
        "derive_daily_returns",
    ),
    _QUALITY_RUN: ("publish_tables", _CHECKS),
    "dashboard_dataset": ("publish_tables",),
}


@dataclass
class Progress:
    """State of a refresh: the row count of each completed stage, and its quality run.

    ``inputs`` maps each stage to a fingerprint of everything its output depends on.
    """

    inputs: dict[str, str] = field(default_factory=dict)
    rows_written: dict[str, int] = field(default_factory=dict)
    quality_run_id: int | None = None
    failed_checks: list[str] = field(default_factory=list)

    def resumed_with(self, fingerprints: dict[str, str]) -> "Progress":
        """Keep the progress of stages with unchanged inputs, or reset if the refresh completed."""
        if self.rows_written.keys() == STAGES.keys():
            return Progress(fingerprints)
        unchanged = [
            s for s in STAGES if s in self.inputs and self.inputs[s] == fingerprints[s]
        ]
        completed = {
            stage: count
            for stage, count in self.rows_written.items()
            if stage in unchanged
        }
        if _QUALITY_RUN in unchanged:
            return Progress(
                fingerprints, completed, self.quality_run_id, self.failed_checks
            )
        return Progress(fingerprints, completed)


class Refresh:
    """Batch pipeline that loads a source directory into an output directory.

    Each stage reads the output of its upstream stages. A guardrail violation raises and aborts the
    remaining stages, while a failed quality check is only reported in the progress. ``checks``
    overrides the standard checks.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        options: LoadOptions = DEFAULT_OPTIONS,
        checks: Sequence[Check] | None = None,
    ):
        self._spark = spark
        self._sources = Dataset(spark, source, options)
        self._output = OutputFolder(output)
        self._options = options
        self._checks = checks or standard_checks(
            CheckThresholds(min_price=options.min_price)
        )
        self._history = QualityHistory(spark, self._output.history)
        self._saved = VersionLog(spark, self._output.refresh_progress)

    def run_stage(self, stage: str) -> Progress:
        """Run a single stage without changing the saved progress of an interrupted refresh."""
        progress = Progress()
        self._run(stage, progress, save=lambda: None)
        return progress

    def run_all(self, *, start_over: bool = False) -> Progress:
        """Run all stages. When resuming, skip completed stages whose inputs are unchanged."""
        _, saved_state = self._saved.latest()
        progress = Progress(**({} if start_over else saved_state)).resumed_with(
            self._fingerprints()
        )
        self._saved.append(asdict(progress))
        for stage in STAGES:
            if stage in progress.rows_written:
                log.info("stage %s finished before the restart", stage)
            else:
                self._run(
                    stage, progress, save=lambda: self._saved.append(asdict(progress))
                )
        progress.rows_written = {
            stage: progress.rows_written[stage] for stage in STAGES
        }
        return progress

    def _fingerprints(self) -> dict[str, str]:
        source_dir = self._sources.folder
        paths = {
            spec.name: find_source(self._spark, source_dir, spec) for spec in _SOURCES
        }
        fingerprints = {
            name: source_fingerprint(self._spark, path) for name, path in paths.items()
        }
        settings = (value for check in self._checks for value in vars(check).values())
        fingerprints[_CHECKS] = repr(
            [setting for setting in settings if not callable(setting)]
        )
        for stage, dependencies in STAGES.items():
            serialized = repr(
                [self._options, *(fingerprints[dep] for dep in dependencies)]
            )
            fingerprints[stage] = hashlib.sha256(serialized.encode()).hexdigest()
        return {stage: fingerprints[stage] for stage in STAGES}

    def _run(self, stage: str, progress: Progress, save: Callable[[], None]) -> None:
        spark = self._spark
        read = self._sources.source
        out = self._output
        options = self._options
        match stage:
            case "ingest_prices":
                row_count = ingest_prices(
                    read(PRICE_FILES), read(WATCHLIST), out.staging, options
                )
            case "ingest_companies":
                row_count = ingest_companies(
                    read(COMPANY_EXPORT), read(WATCHLIST), out.staging, options
                )
            case "ingest_property_sales":
                row_count = ingest_sales(read(ROLLING_SALES), out.staging, options)
            case "derive_daily_returns":
                row_count = derive_returns(spark, out.staging)
            case "publish_tables":
                row_count = publish_staged(spark, out.staging, out.warehouse)
            case "quality_run":
                row_count = self._run_quality(progress, save)
            case "dashboard_dataset":
                row_count = build_dashboard(spark, out.warehouse, out.dashboard)
            case _:
                raise ValueError(
                    f"there is no stage {stage}; choose one of {', '.join(STAGES)}"
                )
        progress.rows_written[stage] = row_count
        save()
        log.info("stage %s wrote %d rows", stage, row_count)

    def _run_quality(self, progress: Progress, save: Callable[[], None]) -> int:
        """Run the quality checks and return the exception count.

        This is the only stage that appends, so the run ID is saved first to make restarts
        idempotent.
        """
        run_id = progress.quality_run_id
        if run_id is None or self._history.finished_run(run_id) is None:
            run_id = progress.quality_run_id = self._history.next_run_id()
            save()
        run = run_quality(
            self._output.warehouse, self._history, checks=self._checks, run_id=run_id
        )
        progress.failed_checks = run.failed_checks
        return run.exception_count
