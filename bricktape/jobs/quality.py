"""Data quality job: check the published tables, append to the history and write the report."""

import logging
from collections.abc import Sequence

from bricktape.cleaning.lineage import get_recorded_totals
from bricktape.quality.catalog import standard_checks
from bricktape.quality.framework import Check
from bricktape.quality.history import QualityHistory, QualityRun
from bricktape.quality.report import write_report
from bricktape.schemas import LOAD_META, PUBLISHED_TABLES
from bricktape.storage import files
from bricktape.storage.snapshots import Snapshot

log = logging.getLogger(__name__)


def run_quality(
    warehouse: str,
    history: QualityHistory,
    *,
    checks: Sequence[Check] | None = None,
    run_id: int | None = None,
) -> QualityRun:
    """Run ``checks``, defaulting to the standard checks. Flagged rows are not removed.

    Pass a reserved ``run_id`` to make retries idempotent. If that run has already finished, it is
    returned instead of being recorded again.
    """
    run = history.finished_run(run_id) if run_id else None
    if run is None:
        snapshot = Snapshot.current(history.spark, warehouse)
        tables = {spec.name: snapshot.read(spec.name) for spec in PUBLISHED_TABLES}
        run = history.record_run(
            tables,
            checks or standard_checks(),
            data_source=get_recorded_totals(tables[LOAD_META.name]).first().data_source,
            run_id=run_id,
            versions=[snapshot.tables[name].version for name in tables],
        )
    report_path = write_report(history, files.join(history.root, "reports"))
    log.info("quality run %d is recorded; its scorecard is %s", run.run_id, report_path)
    if run.failed_checks:
        log.error("critical checks failed: %s", ", ".join(run.failed_checks))
    return run
