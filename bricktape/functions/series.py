"""Window expressions over a time series.

``series`` is a window spec partitioned by entity and ordered by time. Expressions that use the same
``series`` share a single shuffle and sort.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def relative_change(value: str, series: WindowSpec) -> Column:
    """Return ``value / lag(value) - 1``, or null for the first row or a zero previous value."""
    return F.try_divide(value, F.lag(value).over(series)) - 1


def moving_average(value: str, series: WindowSpec, length: int) -> Column:
    """Return the mean of the last ``length`` rows, allowing partial windows."""
    return F.avg(value).over(series.rowsBetween(1 - length, Window.currentRow))


def full_moving_average(value: str, series: WindowSpec, length: int) -> Column:
    """Return the mean of the last ``length`` rows, or null until the window is full."""
    return F.when(
        F.row_number().over(series) >= length, moving_average(value, series, length)
    )


def ratio_to_trailing_mean(value: str, series: WindowSpec, length: int) -> Column:
    """Divide the value by the mean of up to ``length`` preceding rows; null if that mean is 0."""
    return F.try_divide(value, F.avg(value).over(series.rowsBetween(-length, -1)))


def index_to_first(value: str, series: WindowSpec) -> Column:
    """Rebase the series so that its first value is 100."""
    expanding_window = series.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.try_divide(100 * F.col(value), F.first(value).over(expanding_window))
