"""Explicit schemas, keys and required fields for every table. Schemas are never inferred."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TableSpec:
    """A table definition: name, columns with their SQL types, and constraints."""

    name: str
    columns: dict[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    date_column: str | None = None
    id_column: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the schema's columns in order and cast them to their declared types."""
        return df.select(
            *(F.col(name).cast(dtype) for name, dtype in self.columns.items())
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        null_cols = (
            F.lit(None).cast(dtype).alias(name) for name, dtype in self.columns.items()
        )
        return spark.range(1).select(*null_cols).limit(0)

    def of_rows(self, spark: SparkSession, rows: list[dict]) -> DataFrame:
        """Create a small DataFrame from ``rows`` as a local relation, avoiding Python workers."""
        if not rows:
            return self.empty(spark)
        arrow_table = pa.table(
            {name: [row[name] for row in rows] for name in self.columns}
        )
        return self.conform(spark.createDataFrame(arrow_table)).coalesce(1)


_OHLCV_COLUMNS = {
    "open_price": "double",
    "high_price": "double",
    "low_price": "double",
    "close_price": "double",
    "volume": "bigint",
}

# Raw source tables.

PRICE_FILES = TableSpec(
    "price_files",
    {"line_id": "bigint", "file_name": "string", "trade_date": "date"}
    | _OHLCV_COLUMNS
    | {"open_int": "int"},
)
COMPANY_EXPORT = TableSpec(
    "company_export",
    {
        "row_id": "bigint",
        "symbol": "string",
        "company_name": "string",
        "sector": "string",
        "market_cap": "double",
    },
)
WATCHLIST = TableSpec(
    "watchlist",
    {
        "ticker": "string",
        "is_city_hq": "int",
        "manual_name": "string",
        "manual_sector": "string",
        "manual_market_cap": "double",
    },
)
ROLLING_SALES = TableSpec(
    "rolling_sales",
    {
        "row_id": "bigint",
        "borough": "int",
        "block": "bigint",
        "lot": "bigint",
        "neighborhood": "string",
        "building_class_category": "string",
        "sale_price": "string",
        "sale_date": "string",
        "gross_square_feet": "string",
        "land_square_feet": "string",
        "year_built": "int",
    },
)
SALES_FEED = TableSpec(
    "sales_feed",
    {
        "record_id": "bigint",
        "arrived_at": "timestamp",
        "borough": "string",
        "neighborhood": "string",
        "building_class_category": "string",
        "sale_price": "string",
        "sale_date": "string",
        "gross_square_feet": "string",
        "year_built": "string",
    },
)
MARKET_EVENTS = TableSpec(
    "market_events",
    {
        "event_date": "date",
        "ticker": "string",
        "sector": "string",
        "kind": "string",
        "what": "string",
    },
)
STUDY_PERIODS = TableSpec(
    "study_periods", {"period_label": "string", "start_day": "date", "end_day": "date"}
)

# Published tables.

COMPANIES = TableSpec(
    "companies",
    {
        "ticker": "string",
        "company_name": "string",
        "sector": "string",
        "industry": "string",
        "market_cap": "double",
        "is_city_hq": "int",
    },
    key=("ticker",),
    required=("ticker", "company_name", "is_city_hq"),
)
DAILY_PRICES = TableSpec(
    "daily_prices",
    {"ticker": "string", "trade_date": "date"} | _OHLCV_COLUMNS,
    key=("ticker", "trade_date"),
    required=("ticker", "trade_date", "close_price"),
    date_column="trade_date",
)
DAILY_RETURNS = TableSpec(
    "daily_returns",
    {
        "ticker": "string",
        "trade_date": "date",
        "daily_return": "double",
        "ma_7": "double",
        "ma_30": "double",
    },
    key=("ticker", "trade_date"),
    required=("ticker", "trade_date"),
    date_column="trade_date",
)
PROPERTY_SALES = TableSpec(
    "property_sales",
    {
        "sale_id": "bigint",
        "borough": "string",
        "block": "bigint",
        "lot": "bigint",
        "neighborhood": "string",
        "building_class_category": "string",
        "sale_price": "double",
        "sale_date": "date",
        "gross_sqft": "double",
        "year_built": "int",
    },
    key=("borough", "block", "lot", "sale_date", "sale_price"),
    required=("sale_id", "borough", "sale_date", "sale_price", "gross_sqft"),
    date_column="sale_date",
    id_column="sale_id",
)
LOAD_META = TableSpec(
    "load_meta",
    {"meta_key": "string", "meta_value": "string"},
    key=("meta_key",),
    required=("meta_key",),
)
PUBLISHED_TABLES = (COMPANIES, DAILY_PRICES, DAILY_RETURNS, PROPERTY_SALES, LOAD_META)

# The feed has no parcel ID, so live sales are keyed by location, date, price and square footage.
LIVE_SALES = TableSpec(
    "live_sales",
    {
        "borough": "string",
        "neighborhood": "string",
        "building_class_category": "string",
        "sale_price": "double",
        "sale_date": "date",
        "gross_sqft": "double",
        "year_built": "int",
    },
    key=("borough", "neighborhood", "sale_date", "sale_price", "gross_sqft"),
    required=("borough", "sale_date", "sale_price", "gross_sqft"),
    date_column="sale_date",
)

# Data quality history tables.

DQ_RUNS = TableSpec(
    "dq_runs",
    {
        "run_id": "bigint",
        "run_at": "string",
        "data_source": "string",
        "checks_run": "int",
        "checks_passed": "int",
        "checks_warned": "int",
        "checks_failed": "int",
    },
    key=("run_id",),
)
DQ_RESULTS = TableSpec(
    "dq_results",
    {
        "run_id": "bigint",
        "check_id": "string",
        "table_name": "string",
        "dimension": "string",
        "severity": "string",
        "description": "string",
        "rows_checked": "bigint",
        "rows_failed": "bigint",
        "pass_rate": "double",
        "threshold": "double",
        "status": "string",
    },
    key=("run_id", "check_id"),
)
DQ_EXCEPTIONS = TableSpec(
    "dq_exceptions",
    {
        "run_id": "bigint",
        "check_id": "string",
        "record_key": "string",
        "flagged_value": "string",
    },
)
