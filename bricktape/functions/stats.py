"""Statistical expressions that return null when undefined, even in ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bricktape.functions.columns import ColumnOrName, as_column

# Scales a median absolute deviation to the standard deviation of normally distributed data.
MAD_TO_SIGMA = 1.4826

# Tolerance for floating-point summation error when comparing mathematically equal means.
SUMMATION_TOLERANCE = 1e-13


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(100.0 * as_column(part), total)


def percent_change(before: ColumnOrName, after: ColumnOrName) -> Column:
    return percent(as_column(after) - as_column(before), before)


def has_variation(value: ColumnOrName, tolerance: float = 0.0) -> Column:
    """Aggregate: return whether the range (max - min) of the values exceeds ``tolerance``."""
    return F.max(value) - F.min(value) > tolerance


def pearson(x: ColumnOrName, y: ColumnOrName, tolerance: float = 0.0) -> Column:
    """Aggregate: return the correlation of non-null pairs, or null if either column is constant.

    In ANSI mode, the built-in ``corr`` raises a divide-by-zero error on a constant column.
    """
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(
        has_variation(x, tolerance) & has_variation(y, tolerance), correlation
    )


def clip(value: ColumnOrName, limit: float) -> Column:
    """Clip a non-null value to the range ``[-limit, limit]``."""
    return F.greatest(F.least(value, F.lit(limit)), F.lit(-limit))
