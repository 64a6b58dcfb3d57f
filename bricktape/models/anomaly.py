"""Unsupervised multivariate anomaly scoring for sales.

Each feature is standardised within the sale's peer group by its median and interquartile range. The
score is the Mahalanobis distance of those values, so a typical price and a typical square footage
can still be anomalous in combination. Unlike the outlier fences, it also covers small peer groups.
"""

from decimal import Decimal

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bricktape.functions.columns import alias_columns
from bricktape.functions.stats import clip
from bricktape.operators.joins import Lookup
from bricktape.operators.ordering import with_row_number
from bricktape.quality.sales import EARLIEST_YEAR_BUILT, PEER_GROUP

FLAGGED_FRACTION = Decimal("0.02")

# Prior spread of each feature within a peer group. It has the weight of _PRIOR_SAMPLE_SIZE sales,
# which stabilises the estimates for small groups.
_PRIOR_SPREAD = {"psf": 0.3, "price": 0.5, "footage": 0.4, "year": 25.0}
_PRIOR_SAMPLE_SIZE = 5

# Among identical flats, a different size or year is not anomalous, but a different price level is.
_MIN_SPREAD = {"psf": 0.001, "price": 0.2, "footage": 0.2, "year": 15.0}

_IQR_TO_SIGMA = 1 / 1.349
_QUARTILE_ACCURACY = 1_000

# The covariance is fitted on z-scores clipped to this magnitude, so outliers can't inflate it. The
# ridge keeps it invertible, since any two of price, footage and their ratio determine the third.
_FIT_Z_CAP = 3.0
_RIDGE = 0.1


def compute_anomaly_scores(
    sales: DataFrame, flagged_fraction: Decimal = FLAGGED_FRACTION
) -> DataFrame:
    """Compute each sale's ``anomaly_score`` and set ``model_flagged`` for the top-scoring fraction.

    Non-feature columns are passed through unchanged. ``sales`` is read several times, so it should
    be a stored table or a checkpoint.
    """
    standardised = _standardise(sales)
    sale_count, whitening = _fit_whitening(standardised)
    components = [
        sum(
            float(factor) * F.col(f"z_{name}")
            for factor, name in zip(row, _PRIOR_SPREAD)
        )
        for row in whitening
    ]
    score = F.sqrt(sum(component * component for component in components))
    features = {*PEER_GROUP, "sale_price", "gross_sqft", "year_built"}
    passthrough_columns = [name for name in sales.columns if name not in features]
    scored = standardised.select(*passthrough_columns, score.alias("anomaly_score"))

    ranked = with_row_number(scored, [F.desc("anomaly_score"), "sale_id"], "position")
    is_flagged = F.col("position") - 1 < F.lit(flagged_fraction * sale_count)
    return ranked.select(*scored.columns, is_flagged.alias("model_flagged"))


def _feature_columns() -> dict[str, Column]:
    log_price = F.ln("sale_price")
    log_sqft = F.ln("gross_sqft")
    year = F.col("year_built")
    valid_year = F.when(year >= EARLIEST_YEAR_BUILT, year.cast("double"))
    return {
        "psf": log_price - log_sqft,
        "price": log_price,
        "footage": log_sqft,
        "year": valid_year,
    }


def _standardise(sales: DataFrame) -> DataFrame:
    """Add a robust z-score ``z_<feature>`` for each feature; missing values get 0."""
    features = _feature_columns()
    peer_stats = {}
    z_scores = {}
    for name, value in features.items():
        quartiles = F.percentile_approx(value, [0.25, 0.5, 0.75], _QUARTILE_ACCURACY)
        count = F.count(value)
        prior_spread = _PRIOR_SPREAD[name]
        observed_spread = (quartiles[2] - quartiles[0]) * _IQR_TO_SIGMA
        spread = (count * observed_spread + _PRIOR_SAMPLE_SIZE * prior_spread) / (
            count + _PRIOR_SAMPLE_SIZE
        )
        peer_stats[f"centre_{name}"] = quartiles[1]
        peer_stats[f"spread_{name}"] = F.greatest(spread, F.lit(_MIN_SPREAD[name]))
        z_score = (value - F.col(f"centre_{name}")) / F.col(f"spread_{name}")
        z_scores[f"z_{name}"] = F.coalesce(z_score, F.lit(0.0))
    peer_lookup = Lookup(
        sales.groupBy(*PEER_GROUP).agg(*alias_columns(peer_stats)), PEER_GROUP
    )
    return peer_lookup.attach_to(sales).select(*sales.columns, *alias_columns(z_scores))


def _fit_whitening(standardised: DataFrame) -> tuple[int, np.ndarray]:
    """Return the sale count and the whitening matrix that decorrelates the z-scores."""
    clipped = [clip(f"z_{name}", _FIT_Z_CAP) for name in _PRIOR_SPREAD]
    moments = (F.coalesce(F.avg(a * b), F.lit(0.0)) for a in clipped for b in clipped)
    sale_count, *moment_values = standardised.agg(F.count("*"), *moments).first()
    covariance = np.reshape(moment_values, (len(clipped), -1)) + _RIDGE * np.eye(
        len(clipped)
    )
    return sale_count, np.linalg.inv(np.linalg.cholesky(covariance))
