"""Run a job, a stream or a named query.

The exit status is 0 on success, 1 if a critical quality check failed, 2 for invalid arguments,
3 if a guardrail stopped the load and 4 for any other error.
"""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bricktape import schemas
from bricktape.dataset import open_dataset, reading_with
from bricktape.domain import DateWindow
from bricktape.jobs import staging
from bricktape.jobs.dashboard import build_dashboard
from bricktape.jobs.feed import load_feed
from bricktape.jobs.options import DEFAULT_OPTIONS, LoadOptions
from bricktape.jobs.publish import publish_staged
from bricktape.jobs.quality import run_quality
from bricktape.jobs.refresh import STAGES, Refresh
from bricktape.layout import OutputFolder
from bricktape.named_queries import NAMED_QUERIES, sort_for_display
from bricktape.quality.catalog import CheckThresholds, standard_checks
from bricktape.quality.flags import ANALYSIS_READY_VIEW
from bricktape.quality.framework import Check
from bricktape.quality.guardrails import GuardrailError
from bricktape.quality.history import QualityHistory
from bricktape.quality.rule_files import read_sql_rules
from bricktape.quality.sales import FENCE_INPUT_COLUMNS
from bricktape.session import build_session
from bricktape.sources.tables import read_source
from bricktape.storage import files
from bricktape.storage.snapshots import Snapshot
from bricktape.streaming import feed as feed_streams
from bricktape.streaming.prices import start_latest_returns_stream

log = logging.getLogger(__name__)

CHECK_FAILED, GUARDRAIL_STOPPED, CRASHED = 1, 3, 4

Command = Callable[[SparkSession, Namespace], int | None]

_PATH_ARG_HELP = {
    "source": "the source to read",
    "watchlist": "the list of required tickers, as CSV or Parquet",
    "staging": "the folder of staged tables",
    "warehouse": "the folder of published tables",
    "history": "the folder of the quality history and its reports",
    "data": "a folder of sources, or the output folder of a refresh",
    "output": "the folder to write to",
}

_FEED_STREAMS = {
    "feed-ingest": feed_streams.start_ingest,
    "monthly-sales": feed_streams.start_monthly_sales,
    "quality-monitor": feed_streams.start_quality_monitor,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("bricktape").setLevel(logging.INFO)
    try:
        with reading_with(_options(args)):
            return args.command(build_session(args.master, dict(args.conf)), args) or 0
    except GuardrailError as error:
        log.error("stopped by a guardrail: %s", error)
        return GUARDRAIL_STOPPED
    except Exception:
        # An uncaught exception exits with 1, which a scheduler would mistake for a failed check.
        log.exception("stopped by an error")
        return CRASHED


def _ingest_prices(spark: SparkSession, args: Namespace) -> None:
    """Stage a folder of per-ticker price files as daily bars."""
    lines = read_source(spark, args.source, schemas.PRICE_FILES)
    watchlist = read_source(spark, args.watchlist, schemas.WATCHLIST)
    staging.ingest_prices(lines, watchlist, args.staging, _options(args))


def _ingest_companies(spark: SparkSession, args: Namespace) -> None:
    """Stage the company export as the company dimension."""
    export = read_source(
        spark, args.source, schemas.COMPANY_EXPORT, multiline=args.multiline
    )
    watchlist = read_source(spark, args.watchlist, schemas.WATCHLIST)
    staging.ingest_companies(export, watchlist, args.staging, _options(args))


def _ingest_sales(spark: SparkSession, args: Namespace) -> None:
    """Stage the sales export as market sales, with their lineage."""
    export = read_source(
        spark, args.source, schemas.ROLLING_SALES, multiline=args.multiline
    )
    staging.ingest_sales(export, args.staging, _options(args))


def _derive_returns(spark: SparkSession, args: Namespace) -> None:
    """Stage the returns and moving averages of the staged bars."""
    staging.derive_returns(spark, args.staging, args.output)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish all staged tables together."""
    publish_staged(spark, args.staging, args.warehouse)


def _quality(spark: SparkSession, args: Namespace) -> int:
    """Run quality checks on the published tables and append the run to the history."""
    history = QualityHistory(spark, args.history)
    run = run_quality(args.warehouse, history, checks=_select_checks(spark, args))
    return CHECK_FAILED if run.failed_checks else 0


def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Write the dashboard's dataset from the published tables."""
    build_dashboard(spark, args.warehouse, args.output)


def _refresh(spark: SparkSession, args: Namespace) -> int:
    """Run all batch stages on a source folder, resuming an interrupted run."""
    job = Refresh(
        spark, args.source, args.output, _options(args), _select_checks(spark, args)
    )
    result = (
        job.run_stage(args.stage)
        if args.stage
        else job.run_all(start_over=args.start_over)
    )
    return CHECK_FAILED if result.failed_checks else 0


def _feed(spark: SparkSession, args: Namespace) -> None:
    """Load landed feed pages into the live sales table."""
    load_feed(
        read_source(spark, args.source, schemas.SALES_FEED, multiline=args.multiline),
        args.output,
        since=args.since,
        lookback_days=args.lookback_days,
        full=args.full,
        options=_options(args),
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming query that updates a table as files land in a data folder."""
    dataset = open_dataset(spark, args.data)
    sink_args = args.output, args.every
    if args.name == "latest-returns":
        lines = dataset.stream(schemas.PRICE_FILES, args.files_per_batch)
        watchlist = dataset.source(schemas.WATCHLIST)
        query = start_latest_returns_stream(
            lines, watchlist, *sink_args, window=dataset.window
        )
    elif args.name == "price-flags":
        records = dataset.stream(schemas.SALES_FEED, args.files_per_batch)
        reference_sales = dataset.stored_sales(*FENCE_INPUT_COLUMNS)
        query = feed_streams.start_price_flags_stream(
            records, reference_sales, *sink_args, min_price=dataset.min_price
        )
    else:
        records = dataset.stream(schemas.SALES_FEED, args.files_per_batch)
        query = _FEED_STREAMS[args.name](
            records, *sink_args, min_price=dataset.min_price
        )
    query.awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query, and show its first rows or write all of them."""
    result = NAMED_QUERIES[args.name](spark, args.data)
    _write_or_show(result if args.output else sort_for_display(args.name, result), args)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run ad hoc Spark SQL over the cleaned tables and the quality history."""
    needs_flags = ANALYSIS_READY_VIEW in args.statement.lower()
    open_dataset(spark, args.data).create_views(analysis_ready=needs_flags)
    _write_or_show(spark.sql(args.statement), args)


def _unused(spark: SparkSession, args: Namespace) -> None:
    """List superseded and uncommitted versions that can be deleted when no job is running."""
    layout = OutputFolder(args.data)
    staged_paths = [
        files.join(layout.staging, name)
        for name in files.list_names(spark, layout.staging)
    ]
    for root in (layout.root, *staged_paths, layout.warehouse, layout.dashboard):
        for folder in Snapshot.current(spark, root).unused_folders():
            print(folder)


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.save(args.output, args.format, header=True)
    else:
        result.show(args.rows, truncate=False)


def _options(args: Namespace) -> LoadOptions:
    window = DateWindow(args.start, args.end)
    return LoadOptions(
        window, args.min_price, args.data_source, args.strict, multiline=args.multiline
    )


def _select_checks(spark: SparkSession, args: Namespace) -> list[Check]:
    checks = standard_checks(
        CheckThresholds(
            *(getattr(args, field.name) for field in fields(CheckThresholds))
        )
    )
    return checks + (read_sql_rules(spark, args.rules) if args.rules else [])


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="bricktape", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    parser.add_argument(
        "--conf",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="for Spark",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, command: Command, *path_args: str) -> ArgumentParser:
        sub = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for path_arg in path_args:
            sub.add_argument(
                f"--{path_arg}", required=True, help=_PATH_ARG_HELP[path_arg]
            )
        sub.set_defaults(
            command=command, **vars(DEFAULT_OPTIONS), **vars(DEFAULT_OPTIONS.window)
        )
        return sub

    prices = add_command(
        "ingest-prices", _ingest_prices, "source", "watchlist", "staging"
    )
    companies = add_command(
        "ingest-companies", _ingest_companies, "source", "watchlist", "staging"
    )
    sales = add_command("ingest-sales", _ingest_sales, "source", "staging")
    returns = add_command("derive-returns", _derive_returns, "staging")
    add_command("publish", _publish, "staging", "warehouse")
    quality = add_command("quality", _quality, "warehouse", "history")
    add_command("dashboard", _dashboard, "warehouse", "output")
    refresh = add_command("refresh", _refresh, "source", "output")
    feed = add_command("feed", _feed, "source", "output")
    stream = add_command("stream", _stream, "data", "output")
    query = add_command("query", _query, "data")
    sql = add_command("sql", _sql, "data")
    add_command("unused", _unused, "data")

    for sub in (prices, companies, sales, refresh, feed):
        sub.add_argument(
            "--strict", action="store_true", help="stop on any faulty source row"
        )
    for sub in (prices, refresh, stream, query, sql):
        sub.add_argument(
            "--start", type=date.fromisoformat, help="the window's first day"
        )
        sub.add_argument("--end", type=date.fromisoformat, help="the window's last day")
    for sub in (companies, sales, refresh, feed, stream, query, sql):
        sub.add_argument(
            "--multiline",
            action="store_true",
            help="CSV records and JSON pages may span lines; each file is then read by one task",
        )
    for sub in (sales, quality, refresh, feed, stream, query, sql):
        sub.add_argument(
            "--min-price", type=float, help="the lowest price of a market sale"
        )
    for sub in (sales, refresh):
        sub.add_argument(
            "--data-source", help="the provenance to record, such as real or demo"
        )
    for sub in (query, sql):
        sub.add_argument("--output", help="a new folder for the whole result")
        sub.add_argument(
            "--format", choices=["parquet", "csv", "json"], default="parquet"
        )
        sub.add_argument("--rows", type=int, default=50, help="how many rows to show")
    for sub in (quality, refresh):
        sub.add_argument(
            "--rules", help="a TOML file of further checks, written in SQL"
        )
        for field in (
            field for field in fields(CheckThresholds) if field.name != "min_price"
        ):
            option = "--" + field.name.replace("_", "-")
            sub.add_argument(
                option,
                type=field.type,
                default=field.default,
                help="by default %(default)s",
            )

    returns.add_argument("--output", help="another staging folder to write to")
    refresh.add_argument("--stage", choices=STAGES, help="run only this stage")
    refresh.add_argument(
        "--start-over", action="store_true", help="don't resume a stopped run"
    )
    feed.add_argument(
        "--since", type=date.fromisoformat, help="fetch from here, not from the mark"
    )
    feed.add_argument(
        "--lookback-days", type=int, default=0, help="fetch this far before the mark"
    )
    feed.add_argument(
        "--full", action="store_true", help="replace the table with the whole feed"
    )
    stream.add_argument(
        "name", choices=[*_FEED_STREAMS, "price-flags", "latest-returns"]
    )
    stream.add_argument(
        "--every", help="such as '1 minute'; without it, catch up and stop"
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="the most files to take at once"
    )
    query.add_argument(
        "name", choices=NAMED_QUERIES, metavar="NAME", help="one of: %(choices)s"
    )
    sql.add_argument("statement", help="one SELECT statement")
    return parser
