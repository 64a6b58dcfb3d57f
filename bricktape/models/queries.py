"""Named queries that compute estimates and fit models over a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bricktape.dataset import open_dataset
from bricktape.models import sketches, stocks
from bricktape.models.anomaly import compute_anomaly_scores
from bricktape.models.balancing import compute_raking_weights
from bricktape.models.mix_index import mix_adjusted_index
from bricktape.models.pricing import PriceModel
from bricktape.models.trimming import find_trimmed_sales
from bricktape.quality.sales import FENCE_INPUT_COLUMNS
from bricktape.schemas import PROPERTY_SALES

# The last two months of the date window are held out when training the price model.
HOLDOUT_START_DATE = date(2017, 7, 1)


def approx_peer_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and Tukey fences of log price per square foot by peer group."""
    return sketches.approximate_peer_fences(open_dataset(spark, data_dir).sales)


def approx_sector_return_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sector's median return, median absolute deviation and outlier limits."""
    dataset = open_dataset(spark, data_dir)
    return sketches.sector_return_scale(dataset.returns, dataset.companies)


def approx_distinct_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct parcel and block counts in the export, by borough and month."""
    return sketches.distinct_parcels(open_dataset(spark, data_dir).export_rows)


def iterative_psf_trimming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales removed by repeating the price outlier test until convergence."""
    return find_trimmed_sales(
        open_dataset(spark, data_dir).stored_sales("sale_id", *FENCE_INPUT_COLUMNS)
    )


def coverage_balancing_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raking weights that make the cleaned sales representative of all priced records."""
    dataset = open_dataset(spark, data_dir)
    return compute_raking_weights(
        dataset.export_rows, dataset.sales, min_price=dataset.min_price
    )


def mix_adjusted_property_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly property price index adjusted for the mix of properties sold."""
    return mix_adjusted_index(open_dataset(spark, data_dir).sales)


def sale_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's anomaly score, with the model flag and the Tukey fence flag."""
    scored_df = compute_anomaly_scores(
        open_dataset(spark, data_dir).checked_sales("sale_id", "year_built")
    )
    return scored_df.select(
        "sale_id",
        "anomaly_score",
        "model_flagged",
        F.col("flagged").alias("fence_flagged"),
    )


def sale_price_model(
    spark: SparkSession, data_dir: str, held_out_from: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Train on earlier sales and compare predicted with actual prices on the holdout set."""
    sales = open_dataset(spark, data_dir).stored_sales(*PROPERTY_SALES.columns)
    holdout_df = sales.filter(F.col("sale_date") >= held_out_from)
    predictions = PriceModel.fit(sales, before=held_out_from).predict(holdout_df)
    return predictions.select("sale_id", "sale_price", "predicted_price", "price_ratio")


def ticker_market_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stock's alpha and beta against the mean return of all other stocks."""
    return stocks.fit_market_model(open_dataset(spark, data_dir).returns)


def ticker_return_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stocks by daily returns and list each stock's cluster and sector."""
    dataset = open_dataset(spark, data_dir)
    return stocks.cluster_stocks_by_returns(dataset.returns, dataset.companies)
