"""Named quality queries over a data directory, covering individual checks and the run history.

Checks for defects that cleaning removes run on the raw rows, where those defects are still present.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bricktape import schemas
from bricktape.cleaning.prices import PRICE_COLUMNS
from bricktape.cleaning.sales import is_valid_sale
from bricktape.dataset import open_dataset
from bricktape.functions.columns import any_of, alias_columns
from bricktape.operators.dedupe import find_duplicate_keys
from bricktape.operators.panel import find_missing_days
from bricktape.quality import preflight, prices, sales, trends
from bricktape.quality.catalog import standard_checks
from bricktape.quality.framework import evaluate_checks
from bricktape.quality.report import write_report
from bricktape.storage.scratch import create_temp_dir

_PRICE_LINE_COLUMNS = ("line_id", "ticker", "trade_date")


def guardrail_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each load guardrail in the raw sources."""
    data = open_dataset(spark, data_dir)
    watchlist = data.source(schemas.WATCHLIST)
    companies = data.source(schemas.COMPANY_EXPORT)
    return preflight.guardrail_report(
        data.window_lines, watchlist, companies, data.export_rows
    )


def custom_rule_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the custom rules on the source tables in the same way as the standard checks."""
    data = open_dataset(spark, data_dir)
    tables = {spec.name: data.source(spec) for spec in preflight.SOURCES_WITH_RULES}
    scorecard = evaluate_checks(tables, preflight.source_rules()).scorecard()
    return scorecard.drop("table_name", "dimension", "description")


def check_price_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw price rows with a null price or volume."""
    raw_prices = open_dataset(spark, data_dir).window_lines
    null_counts = raw_prices.select(
        *_PRICE_LINE_COLUMNS, prices.count_missing_fields().alias("missing_fields")
    )
    return null_counts.filter(F.col("missing_fields") > 0)


def check_trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing trading days per ticker, caused by halts, late listings or truncated files."""
    return find_missing_days(open_dataset(spark, data_dir).bars, "ticker", "trade_date")


def check_ohlc_consistent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw price rows with inconsistent OHLC prices."""
    raw_prices = open_dataset(spark, data_dir).window_lines
    return raw_prices.filter(prices.has_invalid_ohlc()).select(
        *_PRICE_LINE_COLUMNS, *PRICE_COLUMNS
    )


def check_volume_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw price rows with zero or negative volume."""
    raw_prices = open_dataset(spark, data_dir).window_lines
    return raw_prices.filter(prices.has_no_trades()).select(
        *_PRICE_LINE_COLUMNS, "volume"
    )


def check_unique_ticker_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (ticker, trade date) keys in the raw prices."""
    return find_duplicate_keys(
        open_dataset(spark, data_dir).window_lines, schemas.DAILY_PRICES.key
    )


def check_ticker_in_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers in the raw prices that are missing from the company export."""
    data = open_dataset(spark, data_dir)
    companies = data.source(schemas.COMPANY_EXPORT).withColumnRenamed(
        "symbol", "ticker"
    )
    return prices.find_orphan_tickers(data.window_lines, companies)


def check_return_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily returns that are outliers for their ticker."""
    return prices.return_outliers(open_dataset(spark, data_dir).returns)


def strongest_return_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 25 flagged returns with the largest absolute robust z-score."""
    return prices.find_top_outliers(open_dataset(spark, data_dir).returns)


def check_sale_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales with an incomplete parcel id or a missing date, price or square footage."""
    incomplete_sales = open_dataset(spark, data_dir).sales.filter(
        sales.lacks_required_field()
    )
    return incomplete_sales.select("sale_id", "borough", "block", "lot", "sale_date")


def check_sale_valid_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw sales with an unknown borough code, a non-market price or no positive floor area."""
    data = open_dataset(spark, data_dir)
    name_or_code = F.coalesce("borough", F.col("borough_code").cast("string"))
    invalid_conditions = sales.invalid_value_conditions(data.min_price)
    return (
        data.export_rows.withColumn("borough", name_or_code)
        .select(F.col("sale_id").alias("row_id"), *alias_columns(invalid_conditions))
        .filter(any_of(map(F.col, invalid_conditions)))
    )


def check_year_built(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose year built is missing, too early or after the sale."""
    invalid_sales = open_dataset(spark, data_dir).sales.filter(
        sales.has_implausible_year()
    )
    return invalid_sales.select(
        "sale_id", "year_built", F.year("sale_date").alias("sale_year")
    )


def check_unique_sale_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys among the valid sales in the raw export."""
    data = open_dataset(spark, data_dir)
    valid_sales = data.export_rows.filter(is_valid_sale(data.min_price))
    return find_duplicate_keys(valid_sales, schemas.PROPERTY_SALES.key)


def check_period_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months that have bars or sales, but not both."""
    data = open_dataset(spark, data_dir)
    return sales.month_coverage(data.bars, data.sales).dropna(subset="side")


def check_lineage_reconciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the row counts in ``load_meta`` add up and match the sales table."""
    data = open_dataset(spark, data_dir)
    return sales.reconcile_lineage(data.recorded_lineage, data.sales)


def check_psf_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price-per-square-foot outliers within each borough and building class."""
    sales_df = open_dataset(spark, data_dir).stored_sales(
        "sale_id", *sales.FENCE_INPUT_COLUMNS
    )
    outliers = sales.find_price_outliers(sales_df, sales.compute_peer_fences(sales_df))
    return outliers.select(
        "sale_id", *sales.PEER_GROUP, "psf", "low_psf", "high_psf", "peers"
    )


def check_borough_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each borough's raw sales retained after cleaning."""
    data = open_dataset(spark, data_dir)
    by_borough = data.export_rows.dropna(subset="borough").groupBy("borough")
    return sales.borough_coverage(
        by_borough.agg(F.count("*").alias("source_rows")), data.sales
    )


def quality_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records and values the standard checks currently flag, without recording a run."""
    return evaluate_checks(
        open_dataset(spark, data_dir).stored_tables(), standard_checks()
    ).exceptions


def analysis_ready_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and return a view of sales whose price wasn't flagged in their latest quality run."""
    return open_dataset(spark, data_dir).create_analysis_ready_view()


def latest_quality_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header of the latest finished quality run."""
    return open_dataset(spark, data_dir).history.of_latest_run(schemas.DQ_RUNS)


def latest_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the check results of the latest finished run, worst first."""
    history = open_dataset(spark, data_dir).history
    return trends.scorecard(history.of_latest_run(schemas.DQ_RESULTS))


def quality_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean pass rate per quality dimension for the latest finished run."""
    history = open_dataset(spark, data_dir).history
    return trends.summarise_by_dimension(history.of_latest_run(schemas.DQ_RESULTS))


def quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each check's result with its previous result, across all finished runs."""
    history = open_dataset(spark, data_dir).history
    return trends.check_trend(history.runs(), history.results())


def exception_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five sample exceptions per check for each finished run."""
    history = open_dataset(spark, data_dir).history
    return trends.filter_finished_runs(
        trends.exception_samples(history.exceptions()), history.runs()
    )


def exception_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flag count and status (new, persisting, resolved) of every record ever flagged."""
    history = open_dataset(spark, data_dir).history
    return trends.exception_history(history.runs(), history.exceptions())


def unfinished_quality_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unfinished quality runs that left partial output in the history."""
    history = open_dataset(spark, data_dir).history
    return trends.find_unfinished_runs(
        history.runs(), history.results(), history.exceptions()
    )


def quality_scorecard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest finished run's Markdown report and return it as one row per line."""
    path = write_report(
        open_dataset(spark, data_dir).history, create_temp_dir(spark, "report")
    )
    lines = F.posexplode(F.split(F.btrim("value", F.lit("\n")), "\n")).alias(
        "offset", "line"
    )
    report_df = spark.read.text(path, wholetext=True).select(lines)
    return report_df.select((F.col("offset") + 1).alias("line_no"), "line")
