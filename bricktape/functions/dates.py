"""Date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bricktape.functions.columns import ColumnOrName, as_column

_SECONDS_PER_DAY = 86_400


def year_month(date_col: ColumnOrName) -> Column:
    """Format a date as ``YYYY-MM``, which sorts chronologically."""
    return F.substring(as_column(date_col).cast("string"), 1, 7)


def to_utc_date(timestamp_col: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / _SECONDS_PER_DAY).cast("int")
    )


def is_weekday(date_col: ColumnOrName) -> Column:
    """Return whether a date falls on Monday through Friday."""
    return F.weekday(date_col) < 5
