import random
from datetime import date

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql import functions as F

from bricktape.cleaning.audit import build_row_funnel
from bricktape.domain import DateWindow
from bricktape.operators import dedupe, ordering, panel
from bricktape.operators.joins import Lookup
from bricktape.operators.outliers import with_robust_z
from bricktape.operators.quantiles import exact_quantiles
from tests.compare import assert_same_rows, get_physical_plan
from tests.made_up import INF, NAN

QUANTILES = {"least": 0.0, "q1": 0.25, "middle": 0.5, "p90": 0.9, "most": 1.0}


@pytest.fixture
def hot_rows(spark, set_conf):
    """Skewed rows (one key holds over half), with many shuffle partitions to mimic a cluster."""
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf("spark.sql.shuffle.partitions", "13")
    rng = random.Random(5)
    keys = ["hot"] * 300 + [None] * 60 + [f"k{rng.randrange(60)}" for _ in range(140)]
    rng.shuffle(keys)
    rows = [
        (n, key, rng.choice([None, 0.0, 0.0, 0.0, n / 7])) for n, key in enumerate(keys)
    ]
    return spark.createDataFrame(rows, "n int, key string, x double")


def test_keep_first_returns_entire_first_row_and_treats_null_keys_as_equal(spark):
    rows = [(3, "a", "late"), (1, "a", None), (5, None, "second"), (4, None, "first")]
    df = spark.createDataFrame(rows, "n int, key string, note string")
    assert_same_rows(
        dedupe.keep_first(df, ["key"], "n"), [(1, "a", None), (4, None, "first")]
    )
    assert_same_rows(dedupe.find_duplicate_keys(df, ["key"]), [("a", 2), (None, 2)])
    assert dedupe.anti_join(df, df.filter("n = 4"), ["key"]).count() == 2


def test_upsert_overwrites_with_nulls_and_is_idempotent(spark):
    existing = spark.createDataFrame(
        [("a", "1"), ("b", None)], "key string, value string"
    )
    updates = spark.createDataFrame([("a", None), ("c", "3")], existing.schema)
    once = dedupe.upsert(existing, updates, ["key"])
    assert_same_rows(
        once, [("a", None, "replaced"), ("b", None, "kept"), ("c", "3", "inserted")]
    )
    twice = dedupe.upsert(once.drop("outcome"), updates, ["key"])
    assert_same_rows(twice.drop("outcome"), once.drop("outcome"))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_falls_back_to_salted_join_with_same_result(hot_rows, how):
    lookup_df = hot_rows.groupBy("key").count().filter("count > 2")
    broadcast = Lookup(lookup_df, ["key"]).attach_to(hot_rows, how)
    salted = Lookup(lookup_df, ["key"], max_broadcast_bytes=100).attach_to(
        hot_rows, how
    )
    assert "BroadcastHashJoin" in get_physical_plan(broadcast)
    assert "Broadcast" not in get_physical_plan(salted)
    assert_same_rows(salted, broadcast)
    assert salted.filter("key IS NULL AND count = 60").count() == 60


def test_salted_join_replicates_lookup_rows_only_for_hot_keys(spark, set_conf):
    set_conf("spark.sql.adaptive.enabled", "false")
    df = spark.range(3000).selectExpr("id", "IF(id < 1000, id, NULL) AS key")
    lookup_df = df.groupBy("key").count()
    joined = Lookup(
        lookup_df, ["key"], max_broadcast_bytes=0, hot_rows=100, salts=8
    ).attach_to(df)
    assert (
        sorted(row["count"] for row in joined.collect()) == [1] * 1000 + [2000] * 2000
    )

    node = joined._jdf.queryExecution().executedPlan()
    while node.nodeName() != "Generate":
        node = node.children().last()
    assert node.metrics().apply("numOutputRows").value() == 1000 + 8


def test_large_lookup_supports_stream_static_join(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "rows"))
    lookup = Lookup(
        spark.range(3).selectExpr("id", "-id AS fact"), ["id"], max_broadcast_bytes=0
    )
    joined = lookup.attach_to(
        spark.readStream.schema("id long").parquet(str(tmp_path / "rows"))
    )
    writer = (
        joined.writeStream.format("memory")
        .queryName("attached")
        .trigger(availableNow=True)
    )
    writer.start().awaitTermination()
    assert_same_rows(spark.table("attached"), [(0, 0), (1, -1), (2, -2)])


@pytest.mark.parametrize("max_sorted_rows", [1_000_000, 3])
def test_exact_quantiles_match_numpy(spark, max_sorted_rows):
    rng = np.random.default_rng(3)
    groups = {
        "wide": rng.standard_cauchy(1001) * 1e6,
        "narrow": 2.5 + rng.random(800) * 1e-9,
        "nested clusters": 1 + 10.0 ** -rng.integers(4, 14, 500) * rng.random(500),
        "ties": np.repeat([-1.0, 0.0, 0.0, 7.0], 100),
        "single": np.array([4.0]),
        None: np.array([1.0, 2.0]),
    }
    rows = [(name, float(x)) for name, values in groups.items() for x in values]
    rows += [("wide", None), ("wide", NAN), ("wide", INF), ("no values", None)]
    df = spark.createDataFrame(rows, "name string, x double")

    actual = exact_quantiles(
        df, ["name"], "x", QUANTILES, max_sorted_rows=max_sorted_rows
    ).collect()

    assert {row.name: row.rows for row in actual} == {
        name: len(x) for name, x in groups.items()
    }
    for name, _, *quantiles in actual:
        expected = np.quantile(groups[name], list(QUANTILES.values()))
        np.testing.assert_allclose(quantiles, expected, rtol=1e-14)


def test_exact_quantiles_exclude_groups_below_min_rows(hot_rows):
    actual = exact_quantiles(hot_rows, ["key"], "n", {"middle": 0.5}, min_rows=60)
    assert_same_rows(actual.select("key", "rows"), [("hot", 300), (None, 60)])


@pytest.mark.parametrize("block_rows", [1, 7, 4096])
def test_lag_matches_window_function_across_partitions_and_blocks(hot_rows, block_rows):
    actual = ordering.with_lag(
        hot_rows, ["key"], ["n"], ["n", "x"], "before", block_rows=block_rows
    )
    window_lag = F.lag(F.struct("n", "x")).over(Window.partitionBy("key").orderBy("n"))
    assert_same_rows(actual, hot_rows.withColumn("before", window_lag))


def test_rank_and_row_number_match_window_functions_across_partitions(hot_rows):
    ranked = ordering.with_rank(hot_rows, "x", "n", "rank")
    window_rank = F.rank().over(Window.orderBy(F.desc("x")))
    assert_same_rows(ranked, hot_rows.withColumn("rank", window_rank))
    numbered = ordering.with_row_number(hot_rows, [F.desc("n")], "position")
    assert_same_rows(
        numbered.select("n", "position"), [(n, 500 - n) for n in range(500)]
    )


def test_robust_z_resists_outlier_masking_and_is_zero_when_mad_is_zero(spark):
    rows = [("varied", x) for x in (9.0, 10.0, 11.0, 10.5, 9.5, 400.0, None)]
    rows += [("flat", x) for x in (2.0, 2.0, 2.0, 99.0)]
    scored = with_robust_z(
        spark.createDataFrame(rows, "name string, x double"), ["name"], "x"
    )
    z = {row.x: row.robust_z for row in scored.collect()}
    assert z[400.0] == pytest.approx((400 - 10.25) / (1.4826 * 0.75))
    assert max(abs(z[x]) for x in (9.0, 10.0, 11.0)) < 2
    assert (z[2.0], z[99.0], z[None]) == (0, 0, None)


def test_panel_missing_days_and_leave_one_out_mean(spark):
    day1, day2 = date(2017, 1, 3), date(2017, 1, 4)
    rows = [("a", day1, 1.0), ("b", day1, 2.0), ("c", day1, 6.0), ("a", day2, 5.0)]
    df = spark.createDataFrame(rows, "name string, day date, x double")
    assert_same_rows(
        panel.find_missing_days(df, "name", "day"), [("b", day2), ("c", day2)]
    )
    means = panel.with_leave_one_out_mean(
        df.filter("name = 'a'"), df, "day", "x", "others"
    )
    assert_same_rows(means, [("a", day1, 1.0, 4.0), ("a", day2, 5.0, None)])


def test_business_days_include_endpoints_and_exclude_weekends(spark):
    friday = date(2017, 1, 6)
    monday = date(2017, 1, 9)
    days = panel.business_days(spark, DateWindow(friday, monday), "day")
    assert_same_rows(days, [(friday,), (monday,)])


@pytest.mark.parametrize(("rows_after", "lossless"), [(11, ()), (9, ("step",))])
def test_row_funnel_raises_if_count_grows_or_lossless_step_drops_rows(
    spark, rows_after, lossless
):
    step_counts = {"step": F.lit(rows_after).cast("bigint")}
    with pytest.raises(
        PySparkException, match=f"may not turn 10 rows into {rows_after}"
    ):
        build_row_funnel(
            spark.range(10), F.count("*"), step_counts, lossless=lossless
        ).collect()
