"""Market model regression and clustering of stocks based on their daily returns."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bricktape.functions.stats import SUMMATION_TOLERANCE, pearson, has_variation
from bricktape.operators.joins import Lookup
from bricktape.operators.panel import with_leave_one_out_mean
from bricktape.storage.scratch import checkpoint

MIN_RETURNS = 30


def fit_market_model(returns: DataFrame, min_days: int = MIN_RETURNS) -> DataFrame:
    """Fit an OLS regression of each stock's return on the mean return of all other stocks."""
    valid_returns = checkpoint(_drop_null_returns(returns))
    regression_df = with_leave_one_out_mean(
        valid_returns, valid_returns, "trade_date", "daily_return", "market"
    )
    slope = F.try_divide(F.covar_pop("daily_return", "market"), F.var_pop("market"))
    market_varies = has_variation("market", SUMMATION_TOLERANCE)
    beta = F.when(
        market_varies, F.when(has_variation("daily_return"), slope).otherwise(0.0)
    )
    return (
        regression_df.dropna(subset="market")
        .groupBy("ticker")
        .agg(
            F.count("*").alias("days"),
            (F.avg("daily_return") - beta * F.avg("market")).alias("alpha"),
            beta.alias("beta"),
            F.when(market_varies, pearson("daily_return", "market") ** 2).alias(
                "r_squared"
            ),
        )
        .filter(F.col("days") >= min_days)
    )


def cluster_stocks_by_returns(
    returns: DataFrame,
    companies: DataFrame,
    min_returns: int = MIN_RETURNS,
    seed: int = 7,
) -> DataFrame:
    """Run K-means on standardised return histories, with k set to the number of sectors.

    Sectors are not used as features, so comparing them with the clusters shows whether the
    stocks in a sector move together.
    """
    histories = checkpoint(
        _build_standardised_histories(returns, companies, min_returns)
    )
    num_sectors, num_days = histories.agg(
        F.count_distinct("sector"), F.max(F.size("history"))
    ).first()
    if num_sectors < 2:
        clustered_df = histories.withColumn("cluster_no", F.lit(0))
    else:
        clustered_df = _with_cluster(
            histories, num_sectors, min(num_sectors, num_days), seed
        )

    centroid = vector_to_array(Summarizer.mean(array_to_vector(F.col("history"))))
    centroids = Lookup(
        clustered_df.groupBy("cluster_no").agg(centroid.alias("centre")), ["cluster_no"]
    )
    squared_diffs = F.zip_with(
        "history", "centre", lambda x, mean: (x - mean) * (x - mean)
    )
    squared_distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
    return centroids.attach_to(clustered_df).select(
        "ticker", "sector", "cluster_no", squared_distance.alias("squared_distance")
    )


def _with_cluster(
    histories: DataFrame, num_clusters: int, num_components: int, seed: int
) -> DataFrame:
    """Add ``cluster_no`` by running K-means on the histories' leading principal components.

    Return histories are dominated by idiosyncratic noise, which traps K-means in poor local
    optima. The leading components retain the variation that stocks have in common.
    """
    features_df = histories.withColumn("vector", array_to_vector(F.col("history")))
    pca = PCA(k=num_components, inputCol="vector", outputCol="common")
    reduced_df = pca.fit(features_df).transform(features_df)
    kmeans = KMeans(
        k=num_clusters, seed=seed, featuresCol="common", predictionCol="cluster_no"
    )
    return kmeans.fit(reduced_df).transform(reduced_df)


def _drop_null_returns(returns: DataFrame) -> DataFrame:
    return returns.select("ticker", "trade_date", "daily_return").dropna(
        subset="daily_return"
    )


def _build_standardised_histories(
    returns: DataFrame, companies: DataFrame, min_returns: int
) -> DataFrame:
    """Build each stock's ``history`` array of z-scored returns, with 0 for missing trading days."""
    valid_returns = _drop_null_returns(returns)
    trading_days = valid_returns.select("trade_date").distinct()
    calendar = trading_days.agg(F.sort_array(F.collect_list("trade_date"))).scalar()
    ticker_stats = valid_returns.groupBy("ticker").agg(
        F.map_from_entries(
            F.collect_list(F.struct("trade_date", "daily_return"))
        ).alias("by_day"),
        F.avg("daily_return").alias("mean"),
        F.stddev_pop("daily_return").alias("deviation"),
        ((F.count("*") >= min_returns) & has_variation("daily_return")).alias(
            "is_usable"
        ),
    )
    history = F.transform(
        "calendar",
        lambda day: F.coalesce(
            F.try_divide(F.try_element_at("by_day", day) - F.col("mean"), "deviation"),
            F.lit(0.0),
        ),
    )
    return (
        ticker_stats.filter("is_usable")
        .join(companies.filter(F.col("sector").isNotNull()), "ticker")
        .withColumn("calendar", calendar)
        .select("ticker", "sector", history.alias("history"))
    )
