"""Named queries over a data directory containing either source files or a published warehouse."""

from pyspark.sql import DataFrame, SparkSession

from bricktape.cleaning.sales import is_valid_sale
from bricktape.dataset import open_dataset
from bricktape.plans import feed, flagged_sales, indexes, market, moves, property_market
from bricktape.schemas import MARKET_EVENTS, STUDY_PERIODS


def last_day_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city-headquartered company's close on the last trading day."""
    dataset = open_dataset(spark, data_dir)
    return market.last_day_closes(dataset.bars, dataset.companies)


def reit_first_to_last_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each real estate stock's price change over the analysis window."""
    dataset = open_dataset(spark, data_dir)
    return market.first_to_last_change(dataset.bars, dataset.companies)


def sector_mean_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean daily and annualised returns by sector for city-headquartered companies."""
    dataset = open_dataset(spark, data_dir)
    return market.sector_mean_returns(dataset.returns, dataset.companies)


def ticker_monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, minimum and maximum daily return by ticker and month."""
    return market.monthly_returns(open_dataset(spark, data_dir).returns)


def moving_average_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ticker's short and long moving averages and flag crossovers."""
    return market.moving_average_trend(open_dataset(spark, data_dir).bars)


def cumulative_return_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tickers by cumulative return over the analysis window."""
    dataset = open_dataset(spark, data_dir)
    return market.cumulative_return_rank(dataset.bars, dataset.companies)


def ticker_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's trading day count and date range."""
    return market.trading_days(open_dataset(spark, data_dir).bars)


def business_day_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tickers priced on each weekday to distinguish holidays from data gaps."""
    dataset = open_dataset(spark, data_dir)
    return market.business_day_calendar(dataset.bars, dataset.window)


def daily_index_and_volume_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each close to the ticker's first close and compute volume relative to recent bars."""
    return market.index_and_volume_ratio(open_dataset(spark, data_dir).bars)


def sector_period_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean returns of the real estate and financial sectors for each study period."""
    dataset = open_dataset(spark, data_dir)
    return market.sector_period_returns(
        dataset.bars, dataset.companies, dataset.source(STUDY_PERIODS)
    )


def reit_sector_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the returns of the three largest real estate stocks with each sector."""
    dataset = open_dataset(spark, data_dir)
    return market.leader_correlations(dataset.returns, dataset.companies)


def borough_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sale count, mean prices and mean building age by borough."""
    dataset = open_dataset(spark, data_dir)
    return property_market.borough_price_levels(dataset.sales, dataset.window.end.year)


def monthly_sales_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly sale count and mean price per square foot."""
    return property_market.monthly_volume(open_dataset(spark, data_dir).sales)


def busiest_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 neighborhoods by sale count."""
    return property_market.busiest_neighborhoods(open_dataset(spark, data_dir).sales)


def new_construction_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each borough's new construction share and new vs. prewar price per square foot."""
    return property_market.new_construction(open_dataset(spark, data_dir).sales)


def sales_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the outer-borough house share and office count in the cleaned sales."""
    return property_market.summarise_composition(open_dataset(spark, data_dir).sales)


def multi_lot_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find multi-lot deals and compute price per square foot on their combined area."""
    return property_market.multi_lot_deals(open_dataset(spark, data_dir).sales)


def parcel_resales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sale's holding period and price change since the parcel's previous sale."""
    return property_market.parcel_resales(open_dataset(spark, data_dir).sales)


def reit_vs_property_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly real estate stock and property price indexes, both rebased to 100."""
    dataset = open_dataset(spark, data_dir)
    return indexes.stocks_vs_property(dataset.bars, dataset.companies, dataset.sales)


def reit_vs_cleaned_property_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stock index to the property index, with and without flagged sales."""
    dataset = open_dataset(spark, data_dir)
    checked_sales = dataset.checked_sales("sale_date")
    return indexes.stocks_vs_cleaned_property(
        dataset.bars, dataset.companies, checked_sales
    )


def reit_property_change_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate monthly stock and property index changes, with and without flagged sales."""
    return indexes.change_correlation(reit_vs_cleaned_property_index(spark, data_dir))


def segment_property_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly price indexes for offices, houses and other property."""
    return indexes.segment_index(
        open_dataset(spark, data_dir).checked_sales("sale_date")
    )


def duplicate_effect_on_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of duplicate export records on the property index."""
    dataset = open_dataset(spark, data_dir)
    return indexes.duplicate_effect(
        dataset.export_rows.filter(is_valid_sale(dataset.min_price))
    )


def flagged_move_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flagged move with its events, volume ratio and the other stocks' mean return."""
    dataset = open_dataset(spark, data_dir)
    return moves.attribute_moves_to_events(
        dataset.moves, dataset.companies, dataset.source(MARKET_EVENTS)
    )


def flagged_move_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare relative trading volume between flagged moves and all other days."""
    return moves.compare_flagged_volume(open_dataset(spark, data_dir).moves)


def flagged_moves_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tickers flagged on each day."""
    return moves.flags_by_day(open_dataset(spark, data_dir).moves)


def flagged_move_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each flagged move as market-wide, company news, a likely bad price or unclear."""
    return moves.classify_flagged_moves(open_dataset(spark, data_dir).moves)


def psf_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 flagged sales with the highest price per square foot."""
    dataset = open_dataset(spark, data_dir)
    return flagged_sales.build_review_queue(
        dataset.checked_sales("sale_id", *flagged_sales.REVIEW_COLUMNS)
    )


def psf_flags_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 building classes with the highest share of flagged prices."""
    return flagged_sales.most_flagged_classes(
        open_dataset(spark, data_dir).checked_sales()
    )


def psf_flag_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged sales split into too cheap and too expensive, with likely multi-lot deals."""
    return flagged_sales.summarise_flags_by_side(
        open_dataset(spark, data_dir).checked_sales("sale_date")
    )


def feed_export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile sales between the feed and the export by month and borough."""
    dataset = open_dataset(spark, data_dir)
    return feed.reconcile_with_export(dataset.sales, dataset.feed_sales)


def feed_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise feed latency and count the late-arriving sales a daily load would skip."""
    return feed.summarise_late_arrivals(open_dataset(spark, data_dir).feed_sales)
