"""The four jobs that clean source data and write the staging tables.

Each job follows write-audit-publish: it writes a draft, validates it, and only then replaces the
staged table, so a failed or interrupted job leaves the previous version in place. Unbounded lists,
such as missing tickers, are staged as auxiliary tables; only their size and a sample are logged.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bricktape.cleaning import audit, companies, lineage, prices, sales
from bricktape.functions.columns import any_null, total
from bricktape.jobs.options import DEFAULT_OPTIONS, LoadOptions
from bricktape.quality.guardrails import (
    GuardrailError,
    enforce_spec,
    enforce_types,
    collect_sample_keys,
    reconcile_row_counts,
)
from bricktape.schemas import (
    COMPANIES,
    DAILY_PRICES,
    DAILY_RETURNS,
    LOAD_META,
    PROPERTY_SALES,
    TableSpec,
)
from bricktape.session import run_concurrently
from bricktape.storage import files
from bricktape.storage.scratch import checkpoint
from bricktape.storage.snapshots import Snapshot, StoredTable

log = logging.getLogger(__name__)

TICKER_NOTES_TABLE = "ticker_notes"

_INVALID_LINE_METRICS = ("undated_lines", "close_missing", "close_not_positive")


def get_staged_snapshot(spark: SparkSession, staging: str, spec: TableSpec) -> Snapshot:
    """Return the current snapshot of a staged table and its auxiliary tables.

    Each staged table is versioned independently, so the jobs can run concurrently.
    """
    return Snapshot.current(spark, files.join(staging, spec.name))


def ingest_prices(
    price_files: DataFrame,
    watchlist: DataFrame,
    staging: str,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> int:
    """Stage one bar per watchlist ticker and day, and return the row count."""
    spark = price_files.sparkSession
    area = get_staged_snapshot(spark, staging, DAILY_PRICES)
    lines = prices.parse_price_lines(price_files)
    bars = prices.build_daily_bars(lines, watchlist, options.window, whole_rows=True)
    draft, profile = run_concurrently(
        spark,
        partial(area.draft, DAILY_PRICES.name, bars),
        partial(checkpoint, audit.profile_price_files(lines, options.window)),
    )
    min_rows = options.min_bars_per_ticker * watchlist.count() if options.strict else 0
    watchlist_profile = profile.join(watchlist, "ticker", "left_semi")
    row_count, (notes_draft, note_messages), counts, _ = run_concurrently(
        spark,
        partial(enforce_spec, area.open(draft), DAILY_PRICES, min_rows=min_rows),
        partial(
            _write_notes_draft,
            area,
            audit.find_tickers_without_prices(profile, watchlist),
        ),
        partial(
            _sum_columns,
            watchlist_profile.select(
                "file_lines", "window_lines", *_INVALID_LINE_METRICS
            ),
        ),
        partial(_warn_on_trading_day_mismatch, area.open(draft)),
    )
    violations = [*note_messages.values(), *_report_line_counts(counts, row_count)]
    if options.strict and violations:
        raise GuardrailError(DAILY_PRICES.name, *violations)
    area.publish({DAILY_PRICES.name: draft, TICKER_NOTES_TABLE: notes_draft})
    return row_count


def ingest_companies(
    export: DataFrame,
    watchlist: DataFrame,
    staging: str,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> int:
    """Stage one company per watchlist ticker and return the row count."""
    spark = export.sparkSession
    area = get_staged_snapshot(spark, staging, COMPANIES)
    (draft, row_count), (notes_draft, note_messages), expected_count = run_concurrently(
        spark,
        partial(
            _write_validated_draft,
            area,
            COMPANIES,
            companies.build_company_dimension(export, watchlist),
        ),
        partial(
            _write_notes_draft, area, companies.build_metadata_notes(export, watchlist)
        ),
        watchlist.count,
    )
    reconcile_row_counts(
        "watchlist to companies", expected_count, row_count, allow_drop=False
    )
    violations = [
        message
        for note, message in note_messages.items()
        if note != companies.MANUAL_ENTRY_NOTE
    ]
    if options.strict and violations:
        raise GuardrailError(COMPANIES.name, *violations)
    area.publish({COMPANIES.name: draft, TICKER_NOTES_TABLE: notes_draft})
    return row_count


def ingest_sales(
    export: DataFrame, staging: str, options: LoadOptions = DEFAULT_OPTIONS
) -> int:
    """Stage the market sales with their lineage and return the number of sales."""
    spark = export.sparkSession
    area = get_staged_snapshot(spark, staging, PROPERTY_SALES)
    parsed = sales.parse_export(export)
    market_sales = sales.property_sales(parsed, options.min_price, whole_rows=True)
    draft, profile = run_concurrently(
        spark,
        partial(area.draft, PROPERTY_SALES.name, market_sales),
        partial(checkpoint, lineage.profile_export(parsed, options.min_price)),
    )
    written_sales = area.open(draft)
    min_rows = options.min_sales if options.strict else 0
    lineage_record = lineage.build_lineage_record(
        profile, written_sales, options.data_source
    )
    row_count, lineage_draft, counts = run_concurrently(
        spark,
        partial(enforce_spec, written_sales, PROPERTY_SALES, min_rows=min_rows),
        partial(area.draft, LOAD_META.name, lineage_record),
        partial(_sum_columns, profile.drop("borough")),
    )
    check_cleaning_counts(PROPERTY_SALES.name, counts, strict=options.strict)
    reconcile_row_counts("usable rows to distinct sales", counts["usable"], row_count)
    area.publish({PROPERTY_SALES.name: draft, LOAD_META.name: lineage_draft})
    return row_count


def derive_returns(
    spark: SparkSession, staging: str, output: str | None = None, *, min_bars: int = 1
) -> int:
    """Stage each bar's daily return and moving averages under ``output`` (default: ``staging``)."""
    bars = get_staged_snapshot(spark, staging, DAILY_PRICES).read(DAILY_PRICES.name)
    area = get_staged_snapshot(spark, output or staging, DAILY_RETURNS)
    draft = area.draft(DAILY_RETURNS.name, prices.daily_returns(bars))
    validate = partial(_validate_returns, area.open(draft), min_bars)
    row_count, bar_count = run_concurrently(spark, validate, bars.count)
    reconcile_row_counts("bars to returns", bar_count, row_count, allow_drop=False)
    area.publish({DAILY_RETURNS.name: draft})
    return row_count


def check_cleaning_counts(
    table_name: str, counts: dict[str, int], *, strict: bool
) -> None:
    """Log a sales source's cleaning counts. In strict mode, raise if any market sale is invalid."""
    log.info("%s cleaning counts: %s", table_name, counts)
    reconcile_row_counts(
        f"{table_name} market filter", counts["received"], counts["market"]
    )
    reconcile_row_counts(
        f"{table_name} market rows with a known borough and date",
        counts["market"],
        counts["usable"],
        allow_drop=not strict,
    )


def _write_validated_draft(
    area: Snapshot, spec: TableSpec, rows: DataFrame
) -> tuple[StoredTable, int]:
    draft = area.draft(spec.name, rows)
    return draft, enforce_spec(area.open(draft), spec)


def _write_notes_draft(
    area: Snapshot, notes: DataFrame
) -> tuple[StoredTable, dict[str, str]]:
    """Write a draft of the ticker notes and log one warning per note type."""
    draft = area.draft(TICKER_NOTES_TABLE, notes)
    written_notes, messages = area.open(draft), {}
    for note, count in sorted(written_notes.groupBy("note").count().collect()):
        sample_tickers = collect_sample_keys(
            written_notes.filter(F.col("note") == note), "ticker"
        )
        messages[note] = (
            f"{note}: {count} tickers, starting with {', '.join(sample_tickers)}"
        )
        log.warning("%s (all are listed in %s)", messages[note], TICKER_NOTES_TABLE)
    return draft, messages


def _report_line_counts(counts: dict[str, int], bars: int) -> list[str]:
    """Log the line counts for watchlist tickers and return one message per rejection reason."""
    valid_count = (
        counts["window_lines"] - counts["close_missing"] - counts["close_not_positive"]
    )
    reconcile_row_counts(
        "watchlist lines to usable lines in the window",
        counts["file_lines"],
        valid_count,
    )
    rejected_counts = {reason: counts[reason] for reason in _INVALID_LINE_METRICS}
    rejected_counts["repeated_lines"] = reconcile_row_counts(
        "usable lines to bars", valid_count, bars
    )
    log.info("faulty price lines: %s", rejected_counts)
    return [f"{reason}: {count}" for reason, count in rejected_counts.items() if count]


def _sum_columns(counts: DataFrame) -> dict[str, int]:
    return (
        counts.agg(*(total(name).alias(name) for name in counts.columns))
        .first()
        .asDict()
    )


def _warn_on_trading_day_mismatch(bars: DataFrame) -> None:
    min_days, max_days = (
        bars.groupBy("ticker").count().agg(F.min("count"), F.max("count")).first()
    )
    if min_days != max_days:
        log.warning(
            "tickers differ in their number of trading days, from %d to %d",
            min_days,
            max_days,
        )


def _validate_returns(returns: DataFrame, min_rows: int) -> int:
    """Enforce the table's guardrails in a single per-ticker aggregation and return the row count.

    Only a ticker's first bar may have a null return; any other null indicates a missing close.
    """
    enforce_types(returns, DAILY_RETURNS)
    valid_trade_date = F.when(~any_null(DAILY_RETURNS.required), F.col("trade_date"))
    profile = audit.profile_warm_up(
        returns, F.size(F.collect_set(valid_trade_date)).alias("days")
    )
    sum_exprs = map(total, ("bars", "days", "ma_7_nulls", "ma_30_nulls"))
    invalid_count_expr = F.count_if(F.col("daily_return_nulls") != 1)
    row_count, valid_key_count, ma_7_nulls, ma_30_nulls, invalid_ticker_count = (
        profile.agg(*sum_exprs, invalid_count_expr).first()
    )
    if not min_rows <= row_count == valid_key_count:
        # Data is missing or duplicated. Run the generic guardrails to report the exact violation.
        enforce_spec(returns, DAILY_RETURNS, min_rows=min_rows)
    if invalid_ticker_count:
        message = f"{invalid_ticker_count} tickers don't have exactly one null return"
        raise GuardrailError(DAILY_RETURNS.name, message)
    log.info(
        "%d returns passed; warm-up nulls: %d in ma_7, %d in ma_30",
        row_count,
        ma_7_nulls,
        ma_30_nulls,
    )
    return row_count
