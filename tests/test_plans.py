"""Test physical plan properties that affect performance at scale but not query results."""

import re
from datetime import date

from bricktape.dataset import Dataset
from bricktape.jobs.feed import fetch_feed_records
from bricktape.named_queries import NAMED_QUERIES
from bricktape.plans.market import sector_mean_returns
from bricktape.schemas import SALES_FEED
from tests.compare import assert_same_rows, get_physical_plan


def get_shuffle_keys(df) -> list[tuple[str, ...]]:
    """Return the partitioning columns of each hash shuffle, in bottom-up plan order."""
    shuffles = re.findall(
        r"Arguments: hashpartitioning\((.*), \d+\)", get_physical_plan(df)
    )
    return [tuple(re.findall(r"(\w+)#", keys)) for keys in shuffles]


def test_reit_vs_property_index_prunes_columns_and_pushes_down_date_filter(
    spark, sample_dir
):
    plan = get_physical_plan(NAMED_QUERIES["reit_vs_property_index"](spark, sample_dir))
    read_schemas = " ".join(re.findall(r"ReadSchema: (.*)", plan))
    assert not re.search(
        "address|neighborhood|land_square_feet|open_price|volume", read_schemas
    )
    assert "GreaterThanOrEqual(trade_date,2016-09-01)" in plan


def test_returns_volume_ratios_and_flags_share_one_shuffle_by_ticker(spark, sample_dir):
    assert get_shuffle_keys(Dataset(spark, sample_dir).moves) == [
        ("ticker", "trade_date"),
        ("ticker",),
    ]


def test_prices_are_deduplicated_before_shuffling_by_ticker(
    spark, sample_dir, set_conf
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    moves = Dataset(spark, sample_dir).moves
    assert "Broadcast" not in get_physical_plan(moves)
    assert get_shuffle_keys(moves) == [
        ("ticker", "trade_date"),
        ("ticker",),
        ("ticker",),
    ]


def test_sales_deduplication_uses_partial_aggregation_and_one_shuffle(
    spark, sample_dir
):
    sales = Dataset(spark, sample_dir).sales
    assert len(get_shuffle_keys(sales)) == 1
    assert "partial_min_by" in get_physical_plan(sales)


def test_sector_means_preaggregate_daily_returns_before_shuffle(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    returns = spark.createDataFrame(
        [
            ("A", 0.01),
            ("A", 0.02),
            ("B", 0.06),
            ("NEW", None),
            ("AWAY", 0.5),
            ("UNKNOWN", 0.5),
        ],
        "ticker string, daily_return double",
    )
    companies = spark.createDataFrame(
        [
            ("A", "Energy", 1),
            ("B", "Energy", 1),
            ("NEW", "Energy", 1),
            ("AWAY", "Energy", 0),
        ],
        "ticker string, sector string, is_city_hq int",
    )
    means = sector_mean_returns(returns, companies)
    shuffle_inputs = re.findall(
        r"Exchange\nInput \[\d+\]: (.*)", get_physical_plan(means)
    )
    assert shuffle_inputs and not any(
        "daily_return#" in columns for columns in shuffle_inputs
    )
    assert_same_rows(means, [("Energy", 2, 3.0, 756.0)])


def test_exception_samples_are_limited_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(NAMED_QUERIES["exception_samples"](spark, sample_dir))
    assert "row_number(), 5, Partial" in plan


def test_incremental_fetch_pushes_down_start_date_filter(spark, sample_dir):
    fetched = fetch_feed_records(
        Dataset(spark, sample_dir).source(SALES_FEED), date(2017, 11, 1)
    )
    assert "GreaterThanOrEqual(sale_date,2017-11-01)" in get_physical_plan(fetched)
