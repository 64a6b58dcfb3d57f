"""The 16 standard data quality checks applied to the published tables on every run."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from bricktape import schemas
from bricktape.cleaning.lineage import get_recorded_borough_counts
from bricktape.cleaning.prices import PRICE_COLUMNS
from bricktape.domain import MIN_SALE_PRICE
from bricktape.functions.columns import any_of, total
from bricktape.functions.text import format_message, format_value
from bricktape.operators.dedupe import find_duplicate_keys
from bricktape.operators.panel import find_missing_days
from bricktape.quality import prices, sales
from bricktape.quality.framework import (
    CRITICAL,
    WARNING,
    Check,
    Findings,
    RowRule,
    TableCheck,
    Tables,
)

RETURN_OUTLIERS = "prices.return_outliers"
PRICE_OUTLIERS = "sales.price_per_sqft_outliers"

_COMPANIES_TABLE = schemas.COMPANIES.name
_PRICES_TABLE = schemas.DAILY_PRICES.name
_RETURNS_TABLE = schemas.DAILY_RETURNS.name
_SALES_TABLE = schemas.PROPERTY_SALES.name
_META_TABLE = schemas.LOAD_META.name


@dataclass(frozen=True)
class CheckThresholds:
    """Thresholds that determine whether a record passes or fails the standard checks."""

    min_price: float = MIN_SALE_PRICE
    earliest_year_built: int = sales.EARLIEST_YEAR_BUILT
    return_tolerance: float = prices.RETURN_TOLERANCE
    z_limit: float = prices.Z_LIMIT
    fence_reach: float = sales.IQR_MULTIPLIER
    min_peers: int = sales.MIN_PEERS
    min_borough_share: float = sales.MIN_BOROUGH_SHARE


DEFAULT_THRESHOLDS = CheckThresholds()


def bar_key() -> Column:
    """Build the record key that identifies a bar or return in the review queue."""
    return F.concat_ws(" ", format_value("ticker"), format_value("trade_date"))


def sale_key() -> Column:
    """Build the record key that identifies a sale in the review queue."""
    return F.col("sale_id").cast("string")


def outlier_magnitude() -> Column:
    """Parse an outlier's magnitude from its stored ``flagged_value``; null for other checks."""
    magnitude = F.regexp_extract(
        "flagged_value", r"\b(?:z|factor)[ =][+-]?([0-9.]+)", 1
    )
    return F.when(
        F.col("check_id").isin(RETURN_OUTLIERS, PRICE_OUTLIERS),
        magnitude.try_cast("double"),
    )


def standard_checks(limits: CheckThresholds = DEFAULT_THRESHOLDS) -> list[Check]:
    """Return all 16 standard checks as a list that callers can extend."""
    return [*_market_checks(limits), *_sales_checks(limits), *_load_checks()]


def price_outlier_check(limits: CheckThresholds = DEFAULT_THRESHOLDS) -> Check:
    """Build the price outlier check, the only check the analysis-ready view depends on."""
    return TableCheck(
        check_id=PRICE_OUTLIERS,
        table=_SALES_TABLE,
        dimension="accuracy",
        severity=WARNING,
        threshold=0.98,
        description=(
            f"log price per square foot is within {limits.fence_reach:g} interquartile ranges "
            f"of the middle half of {limits.min_peers} or more peers"
        ),
        inspect=partial(_check_price_outliers, limits=limits),
    )


def _market_checks(limits: CheckThresholds) -> list[Check]:
    return [
        RowRule(
            check_id="prices.required_fields",
            table=_PRICES_TABLE,
            dimension="completeness",
            severity=CRITICAL,
            description="a bar has its four prices and its volume",
            fails=prices.count_missing_fields() > 0,
            key=bar_key(),
            value=format_message("%s of 5 fields null", prices.count_missing_fields()),
        ),
        TableCheck(
            check_id="prices.full_trading_calendar",
            table=_PRICES_TABLE,
            dimension="completeness",
            severity=CRITICAL,
            description="no ticker misses a day on which others traded",
            inspect=_check_calendar_gaps,
        ),
        RowRule(
            check_id="prices.ohlc_consistent",
            table=_PRICES_TABLE,
            dimension="validity",
            severity=CRITICAL,
            description="a positive low and the high enclose the open and close",
            fails=prices.has_invalid_ohlc(),
            key=bar_key(),
            value=format_message(
                "opened at %s, ranged from %s down to %s, closed at %s",
                *(format_value(name, "%.2f") for name in PRICE_COLUMNS),
            ),
        ),
        RowRule(
            check_id="prices.volume_positive",
            table=_PRICES_TABLE,
            dimension="validity",
            severity=WARNING,
            description="some shares changed hands",
            fails=prices.has_no_trades(),
            key=bar_key(),
            value=F.col("volume"),
        ),
        TableCheck(
            check_id="prices.unique_ticker_date",
            table=_PRICES_TABLE,
            dimension="uniqueness",
            severity=CRITICAL,
            description="no ticker has two bars on one day",
            inspect=partial(
                _check_duplicate_keys, spec=schemas.DAILY_PRICES, key=bar_key()
            ),
        ),
        TableCheck(
            check_id="prices.ticker_in_companies",
            table=_PRICES_TABLE,
            dimension="consistency",
            severity=CRITICAL,
            description="a ticker with bars is a known company",
            inspect=_check_unknown_tickers,
        ),
        TableCheck(
            check_id="returns.reconcile_to_prices",
            table=_RETURNS_TABLE,
            dimension="consistency",
            severity=CRITICAL,
            description="a stored return equals the one recomputed from the closes",
            inspect=partial(_check_return_reconciliation, limits=limits),
        ),
        TableCheck(
            check_id=RETURN_OUTLIERS,
            table=_RETURNS_TABLE,
            dimension="accuracy",
            severity=WARNING,
            threshold=0.99,
            description=f"a return's robust z-score for its stock is at most {limits.z_limit:g}",
            inspect=partial(_check_return_outliers, limits=limits),
        ),
    ]


def _sales_checks(limits: CheckThresholds) -> list[Check]:
    return [
        RowRule(
            check_id="sales.required_fields",
            table=_SALES_TABLE,
            dimension="completeness",
            severity=CRITICAL,
            description="a sale has its whole parcel id, a date, a price and footage",
            fails=sales.lacks_required_field(),
            key=sale_key(),
            value=format_message(
                "%s, $%s, %s sqft", _format_parcel_and_date(), *_format_price_and_sqft()
            ),
        ),
        RowRule(
            check_id="sales.valid_values",
            table=_SALES_TABLE,
            dimension="validity",
            severity=CRITICAL,
            description=(
                f"the borough is known, the price at least ${limits.min_price:,.0f} "
                "and the footage positive"
            ),
            fails=any_of(sales.invalid_value_conditions(limits.min_price).values()),
            key=sale_key(),
            value=format_message(
                "%s, $%s, %s sqft", "borough", *_format_price_and_sqft()
            ),
        ),
        RowRule(
            check_id="sales.year_built_plausible",
            table=_SALES_TABLE,
            dimension="validity",
            severity=WARNING,
            threshold=0.999,
            description=f"the building dates from {limits.earliest_year_built} up to its sale",
            fails=sales.has_implausible_year(limits.earliest_year_built),
            key=sale_key(),
            value=F.col("year_built"),
        ),
        TableCheck(
            check_id="sales.unique_natural_key",
            table=_SALES_TABLE,
            dimension="uniqueness",
            severity=CRITICAL,
            description="no parcel is sold twice on one day at one price",
            inspect=partial(
                _check_duplicate_keys,
                spec=schemas.PROPERTY_SALES,
                key=_format_parcel_and_date(),
            ),
        ),
        price_outlier_check(limits),
        TableCheck(
            check_id="sales.borough_coverage",
            table=_SALES_TABLE,
            dimension="completeness",
            severity=WARNING,
            description=f"cleaning leaves a borough {limits.min_borough_share:.0%} of its rows",
            inspect=partial(_check_borough_coverage, limits=limits),
        ),
    ]


def _load_checks() -> list[Check]:
    return [
        TableCheck(
            check_id="cross.period_alignment",
            table=f"{_PRICES_TABLE} + {_SALES_TABLE}",
            dimension="consistency",
            severity=CRITICAL,
            description="a month has both bars and sales, so that the two can be compared",
            inspect=_check_month_alignment,
        ),
        TableCheck(
            check_id="load.lineage_reconciles",
            table=_META_TABLE,
            dimension="consistency",
            severity=CRITICAL,
            description="the recorded row counts add up and match the sales loaded",
            inspect=_check_lineage,
        ),
    ]


def _format_parcel_and_date() -> Column:
    return format_message("%s %s-%s %s", "borough", "block", "lot", "sale_date")


def _format_price_and_sqft() -> list[Column]:
    return [format_value("sale_price", "%.0f"), format_value("gross_sqft", "%.0f")]


def _check_calendar_gaps(tables: Tables) -> Findings:
    bars = tables[_PRICES_TABLE]
    day_count = bars.agg(F.count_distinct("trade_date")).scalar()
    ticker_count_df = bars.agg(F.count_distinct("ticker").alias("tickers"))
    gaps_df = find_missing_days(bars, "ticker", "trade_date")
    return Findings(
        gaps_df,
        bar_key(),
        F.lit("missing"),
        ticker_count_df.select(F.col("tickers") * day_count),
    )


def _check_duplicate_keys(
    tables: Tables, spec: schemas.TableSpec, key: Column
) -> Findings:
    return Findings(
        find_duplicate_keys(tables[spec.name], spec.key),
        key,
        format_message("%s copies", "copies"),
    )


def _check_unknown_tickers(tables: Tables) -> Findings:
    return Findings(
        prices.find_orphan_tickers(tables[_PRICES_TABLE], tables[_COMPANIES_TABLE]),
        F.col("ticker"),
        format_message("%s bars but no company", "price_rows"),
        tables[_PRICES_TABLE].agg(F.count_distinct("ticker")),
    )


def _check_return_reconciliation(tables: Tables, limits: CheckThresholds) -> Findings:
    mismatched_df = prices.find_unreconciled_returns(
        tables[_RETURNS_TABLE], tables[_PRICES_TABLE], limits.return_tolerance
    )
    formatted_returns = (
        format_value(name, "%.6f") for name in ("stored_return", "expected_return")
    )
    return Findings(
        mismatched_df,
        bar_key(),
        format_message("the table has %s, the closes give %s", *formatted_returns),
    )


def _check_return_outliers(tables: Tables, limits: CheckThresholds) -> Findings:
    return Findings(
        prices.return_outliers(tables[_RETURNS_TABLE], limits.z_limit),
        bar_key(),
        F.format_string(
            "moved %+.2f%%, robust z %+.1f", 100 * F.col("daily_return"), "robust_z"
        ),
        tables[_RETURNS_TABLE].agg(F.count("daily_return")),
    )


def _check_price_outliers(tables: Tables, limits: CheckThresholds) -> Findings:
    fences = sales.compute_peer_fences(
        tables[_SALES_TABLE], limits.fence_reach, limits.min_peers
    )
    outlier_factor = F.greatest(
        F.try_divide("psf", "high_psf"), F.try_divide("low_psf", "psf")
    )
    return Findings(
        sales.find_price_outliers(tables[_SALES_TABLE], fences),
        sale_key(),
        F.format_string(
            "%.2f dollars a square foot, past the fence by factor %.2f",
            "psf",
            outlier_factor,
        ),
        fences.facts.agg(total("peers")),
    )


def _check_borough_coverage(tables: Tables, limits: CheckThresholds) -> Findings:
    recorded_counts_df = get_recorded_borough_counts(tables[_META_TABLE])
    coverage_df = sales.borough_coverage(
        recorded_counts_df, tables[_SALES_TABLE], limits.min_borough_share
    )
    message = F.format_string(
        "%.1f%% left: %d export rows gave %d sales",
        100 * F.col("share"),
        "source_rows",
        "kept_rows",
    )
    return Findings(
        coverage_df.filter("failed"),
        F.col("borough"),
        message,
        recorded_counts_df.agg(F.count("*")),
    )


def _check_month_alignment(tables: Tables) -> Findings:
    months_df = sales.month_coverage(tables[_PRICES_TABLE], tables[_SALES_TABLE])
    unmatched_df = months_df.dropna(subset="side")
    return Findings(
        unmatched_df, F.col("month"), F.col("side"), months_df.agg(F.count("*"))
    )


def _check_lineage(tables: Tables) -> Findings:
    counts_df = sales.reconcile_lineage(tables[_META_TABLE], tables[_SALES_TABLE])
    count_columns = ("source_rows", "dropped_rows", "kept_rows", "loaded_rows")
    message = format_message(
        "lineage says %s read, %s dropped, %s kept; the table has %s", *count_columns
    )
    return Findings(
        counts_df.filter("failed"),
        F.lit(_SALES_TABLE),
        message,
        counts_df.select(F.lit(1)),
    )
