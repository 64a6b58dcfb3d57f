"""Validate estimates and models against brute-force results, error bounds and holdout accuracy."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from bricktape.dataset import Dataset
from bricktape.models import mix_index, queries, stocks, trimming
from bricktape.models.balancing import MARGINS, compute_raking_weights
from bricktape.models.mix_index import COMPARABLE_GROUP, mix_adjusted_index
from bricktape.models.pricing import PriceModel
from bricktape.quality.sales import PEER_GROUP
from bricktape.schemas import PROPERTY_SALES
from bricktape.storage.scratch import store
from tests import made_up
from tests.compare import assert_same_rows, select

RETURNS_SCHEMA = "ticker string, trade_date date, daily_return double"


def assert_near_quantile(estimate, values, quantile):
    """Assert that the estimate is within 0.001 relative rank error of the target quantile."""
    ordered, n = np.sort(values), len(values)
    min_rank = math.floor((quantile - 0.001) * n)
    max_rank = math.ceil((quantile + 0.001) * n) + 1
    assert (
        ordered[max(min_rank, 1) - 1] - 1e-9
        <= estimate
        <= ordered[min(max_rank, n) - 1] + 1e-9
    )


def test_approximate_fences(spark, data_dir):
    sales = select(
        data_dir, "SELECT *, log10(psf) AS log_psf FROM checked_sales WHERE peers > 0"
    )
    groups = sales.groupby(list(PEER_GROUP)).log_psf
    actual = queries.approx_peer_fences(spark, data_dir).collect()
    assert {row[:2]: row.peers for row in actual} == groups.size().to_dict()
    for row in actual:
        assert_near_quantile(row.q1, groups.get_group(row[:2]), 0.25)
        assert_near_quantile(row.q3, groups.get_group(row[:2]), 0.75)
        fences = (4 * row.q1 - 3 * row.q3, 4 * row.q3 - 3 * row.q1)
        assert (row.low_fence, row.high_fence) == pytest.approx(fences)


def test_approximate_sector_scale(spark, data_dir):
    returns = select(data_dir, "FROM returns JOIN companies USING (ticker)")
    sectors = returns.groupby(returns.sector.fillna("none")).daily_return
    actual = (
        queries.approx_sector_return_scale(spark, data_dir).fillna("none").collect()
    )
    assert {row.sector: row.return_count for row in actual} == sectors.size().to_dict()
    for row in actual:
        values = sectors.get_group(row.sector)
        assert_near_quantile(row.median_return, values, 0.5)
        assert_near_quantile(row.mad, abs(values - row.median_return), 0.5)
        assert row.high_limit == pytest.approx(row.median_return + 5 * 1.4826 * row.mad)


def test_approximate_distinct_counts(spark, data_dir):
    exact_counts = select(
        data_dir,
        """SELECT borough, month, count(*), count(DISTINCT (block, lot)), count(DISTINCT block)
           FROM export_rows WHERE borough || block || lot || month IS NOT NULL
           GROUP BY ALL ORDER BY ALL""",
    )
    actual = sorted(queries.approx_distinct_parcels(spark, data_dir).collect())
    for row, expected in zip(actual, exact_counts.itertuples(index=False), strict=True):
        assert row[:3] == expected[:3]
        assert row[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_balancing_weights_match_reference_raking(spark, data_dir):
    margins = list(MARGINS)
    priced = select(data_dir, "FROM export_rows WHERE sale_price >= 10000")[
        margins
    ].dropna()
    cells = (
        select(data_dir, "FROM sales").groupby(margins).size().reset_index(name="sales")
    )
    cells["weight"] = 1.0
    for margin in margins * 20:
        weighted = (cells.weight * cells.sales).groupby(cells[margin]).sum()
        cells["weight"] *= cells[margin].map(priced[margin].value_counts() / weighted)

    actual = queries.coverage_balancing_weights(spark, data_dir)
    assert_same_rows(actual, cells.itertuples(index=False))


def test_raking_matches_all_marginal_totals_at_scale(spark):
    priced = spark.range(600_000).selectExpr(
        "string(id % 5) AS borough",
        "string(id % 4001) AS building_class_category",
        "add_months(DATE '2017-01-01', int(id % 12)) AS sale_date",
        "5e5 AS sale_price",
        "pmod(hash(id), 10) <= 4 + id % 5 AS has_footage",
    )
    weights = compute_raking_weights(priced, priced.where("has_footage"))
    assert weights.count() > 200_000
    for margin, group_col in zip(
        MARGINS, [*MARGINS[:2], F.date_format("sale_date", "yyyy-MM")]
    ):
        weighted = weights.groupBy(margin).agg(F.sum(F.col("weight") * F.col("sales")))
        targets = priced.groupBy(group_col).count()
        assert dict(weighted.collect()) == pytest.approx(dict(targets.collect()))


def test_trimming_keeps_plan_size_estimates_bounded_over_forty_rounds(
    spark, monkeypatch
):
    def exceeds_fence(log_psf, candidate):
        q1, q3 = np.quantile([*log_psf, candidate], [0.25, 0.75])
        return candidate > q3 + 3 * (q3 - q1) + 1e-6

    # Each added sale is the smallest upper outlier, and widens the fences to mask the previous one.
    log_psf = [*np.linspace(2, 2.01, 140), *np.linspace(2.3, 2.9, 60)]
    for _ in range(40):
        log_psf.append(
            next(x for x in np.arange(3, 9, 0.001) if exceeds_fence(log_psf, x))
        )
    rows = [(n, "Bronx", "01", 10.0 ** float(x), 1.0) for n, x in enumerate(log_psf)]
    sales = spark.createDataFrame(
        rows, ["sale_id", *PEER_GROUP, "sale_price", "gross_sqft"]
    )

    size_estimates = []

    def store_spy(df):
        size_estimates.append(
            df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        )
        return store(df)

    monkeypatch.setattr(trimming, "store", store_spy)
    actual = trimming.find_trimmed_sales(store(sales)).select(
        "sale_id", "removed_in_round"
    )
    assert_same_rows(actual, [(240 - round_no, round_no) for round_no in range(1, 41)])
    assert max(size_estimates) < 10 * min(size_estimates)


def test_mix_adjusted_index_matches_dummy_variable_regression(spark, awkward_dir):
    sales = select(awkward_dir, "FROM sales").dropna(subset=list(COMPARABLE_GROUP))
    months = pd.get_dummies(sales.month)
    groups = pd.get_dummies(sales.groupby(list(COMPARABLE_GROUP)).ngroup())
    design_matrix = np.hstack([months.iloc[:, 1:], groups]).astype(float)
    effects = [0.0, *np.linalg.lstsq(design_matrix, np.log(sales.psf))[0]]
    disconnected_month = "2019-05"
    expected = [
        (
            month,
            int(count),
            None if month == disconnected_month else 100 * math.exp(effect),
        )
        for (month, count), effect in zip(months.sum().items(), effects)
    ]
    assert_same_rows(queries.mix_adjusted_property_index(spark, awkward_dir), expected)


def test_mix_adjusted_index_links_months_transitively(spark, tmp_path):
    sales = [
        (1, 1, 100),
        (1, 2, 110),
        (2, 2, 900),
        (2, 3, 1800),
        (3, 4, 50),
        (3, 5, 60),
    ]
    rows = [
        made_up.make_export_row(
            block=block, sale_date=f"2017-0{month}-01", sale_price=f"{psf}000"
        )
        for block, month, psf in sales
    ]
    folder = made_up.write_sources(
        tmp_path, rolling_sales=made_up.add_row_numbers(rows, "row_id")
    )
    actual = sorted(mix_adjusted_index(Dataset(spark, folder).sales).collect())
    assert [row.price_index for row in actual] == pytest.approx(
        [100, 110, 220, None, None]
    )


def test_mix_adjusted_index_recovers_effects_for_300_months(spark):
    sales = spark.range(300 * 20).selectExpr(
        "int(id % 300) AS n", "id DIV 300 AS block"
    )
    sales = sales.where("n % 20 <> block").selectExpr(
        "'Bronx' AS borough",
        "block",
        "'01' AS building_class_category",
        "add_months(DATE '1990-01-01', n) AS sale_date",
        "(block + 1) * (100 + n) * 1e3 AS sale_price",
        "1e3 AS gross_sqft",
    )
    actual = sorted(mix_adjusted_index(sales).collect())
    assert [row.price_index for row in actual] == pytest.approx(range(100, 400))


def test_mix_adjusted_index_raises_if_not_converged(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(mix_index, "_MAX_STEPS_PER_MONTH", 0)
    with pytest.raises(ArithmeticError, match="converge"):
        queries.mix_adjusted_property_index(spark, awkward_dir)


def test_anomaly_model_ranks_iqr_outliers_high_and_flags_top_two_percent(
    spark, data_dir
):
    actual = queries.sale_anomaly_model(spark, data_dir).toPandas()
    expected = select(data_dir, "SELECT sale_id, flagged FROM checked_sales")
    assert dict(zip(actual.sale_id, actual.fence_flagged)) == dict(
        expected.itertuples(index=False)
    )
    assert len(actual) == len(expected)
    assert np.isfinite(actual.anomaly_score).all()

    ranked = actual.sort_values(["anomaly_score", "sale_id"], ascending=[False, True])
    top_n = math.ceil(len(actual) / 50)
    assert ranked.model_flagged.tolist() == [True] * top_n + [False] * (
        len(actual) - top_n
    )

    n_pos = actual.fence_flagged.sum()
    u_statistic = (
        actual.anomaly_score.rank()[actual.fence_flagged].sum()
        - n_pos * (n_pos + 1) / 2
    )
    assert u_statistic / (n_pos * (len(actual) - n_pos)) > 0.95


def test_price_model_beats_borough_median_on_holdout_set(spark, sample_dir):
    sales = select(sample_dir, "SELECT *, month >= '2017-07' AS held_out FROM sales")
    medians = sales[~sales.held_out].groupby("borough").psf.median()
    holdout = sales[sales.held_out]
    baseline_error = np.log(holdout.psf / holdout.borough.map(medians)).abs().median()

    actual = queries.sale_price_model(spark, sample_dir).toPandas()

    assert sorted(actual.sale_id) == sorted(holdout.sale_id)
    np.testing.assert_allclose(
        actual.price_ratio, actual.sale_price / actual.predicted_price
    )
    assert np.log(actual.price_ratio).abs().median() < 0.7 * baseline_error


def test_price_model_has_no_holdout_leakage_and_handles_unseen_features(
    spark, awkward_dir
):
    split_date = date(2017, 1, 9)
    sales = Dataset(spark, awkward_dir).stored_sales(*PROPERTY_SALES.columns)
    price = F.when(F.col("sale_date") >= split_date, 1e9).otherwise(F.col("sale_price"))
    repriced = sales.withColumn("sale_price", price)
    original_predictions, repriced_predictions = (
        PriceModel.fit(df, split_date)
        .predict(df)
        .select("sale_id", "predicted_price")
        .collect()
        for df in (sales, repriced)
    )
    assert_same_rows(original_predictions, repriced_predictions)
    assert all(0 < row.predicted_price < math.inf for row in original_predictions)


def test_clusters_have_correct_distances_and_fit_comparably_to_sectors(spark, data_dir):
    returns = select(
        data_dir,
        """SELECT ticker, sector, trade_date,
                  (daily_return - avg(daily_return) OVER own)
                      / stddev_pop(daily_return) OVER own AS z
           FROM returns JOIN companies USING (ticker) WHERE sector IS NOT NULL
           WINDOW own AS (PARTITION BY ticker)
           QUALIFY count(*) OVER own >= 30 AND count(DISTINCT daily_return) OVER own > 1""",
    )
    vectors = returns.pivot(index="ticker", columns="trade_date", values="z").fillna(0)

    def sq_distances(labels):
        return ((vectors - vectors.groupby(labels).transform("mean")) ** 2).sum(axis=1)

    actual = queries.ticker_return_clusters(spark, data_dir).toPandas()
    actual = actual.set_index("ticker").sort_index()

    assert list(actual.index) == list(vectors.index)
    assert set(actual.cluster_no) <= set(range(actual.sector.nunique()))
    np.testing.assert_allclose(
        actual.squared_distance, sq_distances(actual.cluster_no), atol=1e-9
    )
    assert (
        len(actual) < 50
        or actual.squared_distance.sum() <= 1.2 * sq_distances(actual.sector).sum()
    )


def test_single_sector_produces_single_cluster(spark, sound_dir):
    dataset = Dataset(spark, sound_dir)
    companies = dataset.companies.withColumn("sector", F.lit("Energy"))
    clusters = stocks.cluster_stocks_by_returns(
        dataset.returns, companies, min_returns=5
    )
    assert_same_rows(clusters.select("ticker", "cluster_no"), [("AAA", 0), ("BBB", 0)])


def test_market_model_handles_constant_stock_or_market_returns(spark):
    days = [date(2017, 1, 1) + timedelta(n) for n in range(30)]
    rows = [("STEADY", day, 0.1) for day in days] + [
        ("WILD", day, day.day / 70) for day in days
    ]
    assert_same_rows(
        stocks.fit_market_model(spark.createDataFrame(rows, RETURNS_SCHEMA)),
        [("STEADY", 30, 0.1, 0.0, None), ("WILD", 30, None, None, None)],
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.coverage_balancing_weights,
        queries.mix_adjusted_property_index,
        queries.sale_anomaly_model,
        queries.sale_price_model,
        queries.ticker_return_clusters,
    ],
)
def test_empty_input_returns_empty_result(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
