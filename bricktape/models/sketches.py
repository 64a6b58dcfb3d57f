"""Approximate aggregations using single-pass sketches, whose size is independent of group size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bricktape.functions.columns import ColumnOrName
from bricktape.functions.real_estate import sale_month
from bricktape.functions.stats import MAD_TO_SIGMA
from bricktape.operators.joins import Lookup
from bricktape.operators.outliers import with_fences
from bricktape.quality.prices import Z_LIMIT
from bricktape.quality.sales import IQR_MULTIPLIER, MIN_PEERS, PEER_GROUP, log_psf
from bricktape.storage.scratch import checkpoint

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000

# 2**15 HyperLogLog registers give a standard error of about 0.6 percent.
DISTINCT_REGISTER_BITS = 15


def approximate_peer_fences(
    sales: DataFrame,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_peers: int = MIN_PEERS,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Estimate peer group quartiles and Tukey fences of log price per square foot in one pass."""
    quartiles = F.percentile_approx(log_psf(), [0.25, 0.75], accuracy)
    peer_stats = (
        sales.dropna(subset=list(PEER_GROUP))
        .groupBy(*PEER_GROUP)
        .agg(
            F.count("*").alias("peers"),
            quartiles[0].alias("q1"),
            quartiles[1].alias("q3"),
        )
    )
    return with_fences(peer_stats.filter(F.col("peers") >= min_peers), iqr_multiplier)


def sector_return_scale(
    returns: DataFrame,
    companies: DataFrame,
    z_limit: float = Z_LIMIT,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Estimate each sector's median return, median absolute deviation and outlier limits.

    The limits are intended for stocks with little history of their own.
    """
    sector_returns = returns.filter(F.col("daily_return").isNotNull()).join(
        companies, "ticker"
    )
    sector_returns = checkpoint(sector_returns.select("sector", "daily_return"))
    medians = sector_returns.groupBy("sector").agg(
        F.percentile_approx("daily_return", 0.5, accuracy).alias("median_return")
    )
    median = F.col("median_return")
    margin = z_limit * MAD_TO_SIGMA * F.col("mad")
    return (
        Lookup(medians, ["sector"])
        .attach_to(sector_returns)
        .groupBy("sector")
        .agg(
            F.count("*").alias("return_count"),
            F.max(median).alias("median_return"),
            F.percentile_approx(
                F.abs(F.col("daily_return") - median), 0.5, accuracy
            ).alias("mad"),
        )
        .withColumns({"low_limit": median - margin, "high_limit": median + margin})
    )


def distinct_parcels(
    export_rows: DataFrame, register_bits: int = DISTINCT_REGISTER_BITS
) -> DataFrame:
    """Estimate the distinct parcels and blocks sold per borough and month, at any price."""

    def approx_distinct(column: ColumnOrName) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, register_bits))

    return (
        export_rows.dropna(subset=["borough", "block", "lot", "sale_date"])
        .groupBy("borough", sale_month())
        .agg(
            F.count("*").alias("source_rows"),
            approx_distinct(F.xxhash64("block", "lot")).alias("parcels"),
            approx_distinct("block").alias("blocks"),
        )
    )
