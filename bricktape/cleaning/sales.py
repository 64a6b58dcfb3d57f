"""Parse the sales export and the live feed, and filter them to market sales.

Both sources are parsed into the same column names, so they share one set of cleaning rules in
batch and streaming jobs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bricktape.domain import BOROUGHS, MIN_SALE_PRICE
from bricktape.functions.columns import count_by_condition
from bricktape.functions.parsing import (
    code_to_label,
    parse_date,
    parse_unsigned_int,
    parse_number,
)
from bricktape.operators.dedupe import keep_first
from bricktape.schemas import PROPERTY_SALES

# Each source's string-typed amount columns, mapped to their parsed column names.
FEED_AMOUNT_COLUMNS = {"sale_price": "sale_price", "gross_square_feet": "gross_sqft"}
EXPORT_AMOUNT_COLUMNS = FEED_AMOUNT_COLUMNS | {"land_square_feet": "land_sqft"}


def parse_export(export: DataFrame) -> DataFrame:
    """Parse export rows into typed columns, keeping each raw amount as ``<name>_text``."""
    return export.select(
        F.col("row_id").alias("sale_id"),
        F.col("borough").alias("borough_code"),
        code_to_label("borough", BOROUGHS).alias("borough"),
        "block",
        "lot",
        *_parse_common_fields(),
        *_parse_amounts(EXPORT_AMOUNT_COLUMNS, drop_commas=False),
        "year_built",
    )


def parse_feed(feed: DataFrame) -> DataFrame:
    """Parse feed records into typed columns. Unlike the export, they use thousands separators."""
    boroughs = {str(code): name for code, name in BOROUGHS.items()}
    return feed.select(
        "record_id",
        "arrived_at",
        code_to_label("borough", boroughs).alias("borough"),
        *_parse_common_fields(),
        *_parse_amounts(FEED_AMOUNT_COLUMNS, drop_commas=True),
        parse_unsigned_int("year_built", 4).cast("int").alias("year_built"),
    )


def is_market_sale(min_price: float = MIN_SALE_PRICE) -> Column:
    """Match rows with an arm's-length price (at least ``min_price``) and positive square footage."""
    return (F.col("sale_price") >= min_price) & (F.col("gross_sqft") > 0)


def has_borough_and_date() -> Column:
    return F.col("borough").isNotNull() & F.col("sale_date").isNotNull()


def is_valid_sale(min_price: float = MIN_SALE_PRICE) -> Column:
    """Match market sales with a known borough and a valid date."""
    return is_market_sale(min_price) & has_borough_and_date()


def drop_reason_conditions(min_price: float = MIN_SALE_PRICE) -> dict[str, Column]:
    """Map market filter drop reasons to conditions. The footage and price reasons can overlap."""
    price = F.col("sale_price")
    gross_sqft = F.col("gross_sqft")
    return {
        "price_missing": price.isNull(),
        "price_zero": price == 0,
        "price_nominal": (price > 0) & (price < min_price),
        "footage_missing_or_zero": gross_sqft.isNull() | (gross_sqft == 0),
    }


def cleaning_count_exprs(min_price: float = MIN_SALE_PRICE) -> list[Column]:
    """Return count aggregates for ``received``, each drop reason, ``market`` and ``usable``."""
    filters = {"market": is_market_sale(min_price), "usable": is_valid_sale(min_price)}
    return [
        F.count("*").alias("received"),
        *count_by_condition(drop_reason_conditions(min_price) | filters),
    ]


def property_sales(
    export_rows: DataFrame,
    min_price: float = MIN_SALE_PRICE,
    *,
    whole_rows: bool = False,
) -> DataFrame:
    """Deduplicate valid export rows by parcel, date and price, keeping the first.

    ``sale_id`` is the record number in the export. It is stable across reloads of the same export,
    but may identify a different sale in the next one.
    """
    valid_sales = export_rows.filter(is_valid_sale(min_price)).select(
        *PROPERTY_SALES.columns
    )
    return keep_first(valid_sales, PROPERTY_SALES.key, "sale_id", whole_rows=whole_rows)


def _parse_common_fields() -> list[Column]:
    return [
        F.trim("neighborhood").alias("neighborhood"),
        F.trim("building_class_category").alias("building_class_category"),
        parse_date("sale_date").alias("sale_date"),
    ]


def _parse_amounts(
    amount_columns: dict[str, str], *, drop_commas: bool
) -> list[Column]:
    raw_columns = [
        F.col(source).alias(f"{name}_text") for source, name in amount_columns.items()
    ]
    parsed_columns = [
        parse_number(source, drop_commas=drop_commas).alias(name)
        for source, name in amount_columns.items()
    ]
    return raw_columns + parsed_columns
