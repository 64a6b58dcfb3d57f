"""Iterative trimming: repeat the price outlier test until convergence to find masked outliers."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bricktape.functions.real_estate import price_per_sqft
from bricktape.operators.joins import Lookup
from bricktape.operators.outliers import fence_side, with_fences
from bricktape.operators.quantiles import exact_quantiles
from bricktape.quality.sales import IQR_MULTIPLIER, MIN_PEERS, PEER_GROUP
from bricktape.storage.scratch import store

_QUANTILE_LEVELS = {"lowest": 0.0, "q1": 0.25, "q3": 0.75, "highest": 1.0}


def find_trimmed_sales(
    sales: DataFrame, reach: float = IQR_MULTIPLIER, min_peers: int = MIN_PEERS
) -> DataFrame:
    """Return the sales trimmed as outliers, each with the iteration that removed it.

    A group with no outliers has converged, so each iteration materialises only the groups that
    still have some, and the next reads only those. ``sales`` should be a stored table or
    checkpoint.
    """
    columns = ["sale_id", *PEER_GROUP, "psf"]
    log_psf = F.log10("psf")
    is_removed = fence_side(log_psf).isNotNull().alias("is_removed")
    has_outliers = fence_side("lowest").isNotNull() | fence_side("highest").isNotNull()

    remaining_df = sales.dropna(subset=list(PEER_GROUP)).withColumn(
        "psf", price_per_sqft()
    )
    removed_dfs = []
    for iteration in count(1):
        quantiles = exact_quantiles(
            remaining_df, PEER_GROUP, log_psf, _QUANTILE_LEVELS, min_rows=min_peers
        )
        fences = Lookup(with_fences(quantiles, reach).filter(has_outliers), PEER_GROUP)
        checked_df = fences.attach_to(remaining_df).select(*columns, is_removed)
        checked_df = store(checked_df) if fences.measured.rows else checked_df.limit(0)
        removed_in_round = F.lit(iteration).alias("removed_in_round")
        removed_dfs.append(
            checked_df.filter("is_removed").select(*columns, removed_in_round)
        )
        if not fences.measured.rows:
            return reduce(DataFrame.union, removed_dfs)
        remaining_df = checked_df.filter(~F.col("is_removed")).select(*columns)
