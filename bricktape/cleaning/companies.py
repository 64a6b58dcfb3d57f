"""Build the company dimension from the export, falling back to manual watchlist metadata."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bricktape.functions.columns import is_true, matching_labels
from bricktape.functions.parsing import finite_or_null
from bricktape.operators.dedupe import keep_first, find_duplicate_keys

MANUAL_ENTRY_NOTE = "added by hand"
NO_METADATA_NOTE = "no metadata"
DUPLICATE_IN_EXPORT_NOTE = "repeated in the export"


def build_company_dimension(export: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return one row per watchlist ticker, using manual values only if no export row is complete."""

    def select_with_fallback(export_col: str, manual_col: str) -> Column:
        return F.when(_has_export_match(), F.col(export_col)).otherwise(
            F.col(manual_col)
        )

    sector = select_with_fallback("sector", "manual_sector")
    return _join_first_export_row(watchlist, export).select(
        "ticker",
        F.coalesce(select_with_fallback("company_name", "manual_name"), "ticker").alias(
            "company_name"
        ),
        sector.alias("sector"),
        sector.alias("industry"),
        finite_or_null(select_with_fallback("market_cap", "manual_market_cap")).alias(
            "market_cap"
        ),
        is_true(F.col("is_city_hq") == 1).cast("int").alias("is_city_hq"),
    )


def build_metadata_notes(export: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return a row per watchlist ``ticker`` and ``note`` on manual, missing or duplicate metadata."""
    duplicates = find_duplicate_keys(
        export.select(F.col("symbol").alias("ticker")), ["ticker"]
    )
    has_name = F.col("manual_name").isNotNull()
    has_sector = F.col("manual_sector").isNotNull()
    note_conditions = {
        MANUAL_ENTRY_NOTE: ~_has_export_match() & (has_name | has_sector),
        NO_METADATA_NOTE: ~_has_export_match() & ~(has_name & has_sector),
        DUPLICATE_IN_EXPORT_NOTE: F.col("copies").isNotNull(),
    }
    tickers = _join_first_export_row(watchlist, export).join(
        duplicates, "ticker", "left"
    )
    return tickers.select(
        "ticker", F.explode(matching_labels(note_conditions)).alias("note")
    )


def _join_first_export_row(watchlist: DataFrame, export: DataFrame) -> DataFrame:
    """Left join the watchlist to each ticker's first export row that has a name and a sector."""
    complete_rows = export.dropna(subset=["symbol", "company_name", "sector"])
    deduplicated = keep_first(complete_rows, ["symbol"], "row_id")
    return watchlist.join(deduplicated, F.col("ticker") == F.col("symbol"), "left")


def _has_export_match() -> Column:
    return F.col("symbol").isNotNull()
