"""Markdown report for the latest quality run.

Spark reduces the history to one row and a few sample exceptions per check. Only those are collected
to the driver, so the report's size depends on the number of checks rather than the data volume.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby

from pyspark.sql import Row

from bricktape.cleaning.lineage import UNKNOWN_DATA
from bricktape.quality import trends
from bricktape.quality.catalog import outlier_magnitude
from bricktape.quality.history import QualityHistory
from bricktape.schemas import DQ_RUNS
from bricktape.session import run_concurrently
from bricktape.storage import files

_TITLE = "# Data quality scorecard"

# Each layout maps a column heading to the format string for its cells.
_DIMENSION_TABLE_LAYOUT = {
    "Dimension": "{dimension}",
    "Checks": "{checks}",
    "Mean pass rate": "{avg_pass_pct:.2f}%",
    "Not passing": "{not_passing}",
}
_CHECK_TABLE_LAYOUT = {
    "Status": "{status}",
    "Check": "`{check_id}`",
    "Expectation": "{description}",
    "Checked": "{rows_checked:,}",
    "Failed": "{rows_failed:,}",
    "Pass rate": "{pass_rate:.2%}",
    "Threshold": "{threshold:.2%}",
}


def write_report(history: QualityHistory, output_dir: str) -> str:
    """Write the latest finished run's report to ``output_dir`` if missing, and return its path."""
    run = history.of_latest_run(DQ_RUNS).first()
    path = files.join(
        output_dir, f"scorecard-run-{run.run_id}.md" if run else "scorecard-empty.md"
    )
    if not files.exists(history.spark, path):
        blocks = (
            _render_blocks(history, run)
            if run
            else [_TITLE, "No quality run has finished yet."]
        )
        files.create_text(history.spark, path, "\n\n".join(blocks) + "\n")
    return path


def _render_blocks(history: QualityHistory, run: Row) -> Iterator[str]:
    results = history.results(run.run_id)
    exceptions = history.exceptions(run.run_id)
    dimensions, checks, samples = run_concurrently(
        history.spark,
        trends.summarise_by_dimension(results)
        .orderBy("avg_pass_pct", "dimension")
        .collect,
        results.orderBy(*trends.worst_first()).collect,
        trends.exception_samples(
            exceptions, leading=[outlier_magnitude().desc()]
        ).collect,
    )
    yield _TITLE
    yield (
        f"Run {run.run_id} of {run.run_at}, on {run.data_source or UNKNOWN_DATA} data. "
        f"Of {run.checks_run} checks, **{run.checks_passed} passed, "
        f"{run.checks_warned} warned and {run.checks_failed} failed**."
    )
    yield "## By dimension, weakest first"
    yield _render_table(_DIMENSION_TABLE_LAYOUT, dimensions)
    yield "## Every check, worst first"
    yield _render_table(_CHECK_TABLE_LAYOUT, checks)
    if samples:
        yield "## Sample exceptions, strongest outliers first"
        yield from _render_sample_lists(samples)


def _render_sample_lists(samples: Iterable[Row]) -> Iterator[str]:
    ordered = sorted(samples, key=lambda row: (row.check_id, row.sample_no))
    for (check_id, total), rows in groupby(
        ordered, lambda row: (row.check_id, row.total_flagged)
    ):
        yield f"### `{check_id}`: {total:,} flagged"
        yield "\n".join(
            _collapse_newlines(
                f"- `{row.record_key}`: {row.flagged_value or '(no value)'}"
            )
            for row in rows
        )


def _render_table(layout: Mapping[str, str], rows: Sequence[Row]) -> str:
    body = (
        [template.format(**row.asDict()) for template in layout.values()]
        for row in rows
    )
    return "\n".join(
        _render_table_row(cells) for cells in (layout, ["---"] * len(layout), *body)
    )


def _render_table_row(cells: Iterable[str]) -> str:
    return (
        "| "
        + " | ".join(_collapse_newlines(cell).replace("|", r"\|") for cell in cells)
        + " |"
    )


def _collapse_newlines(text: str) -> str:
    return " ".join(text.splitlines())
