"""String formatting for display. Null values are rendered as the string ``null``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bricktape.functions.columns import ColumnOrName, as_column


def format_value(value: ColumnOrName, pattern: str | None = None) -> Column:
    """Format a value as a string, using a printf-style pattern if given."""
    value = as_column(value)
    formatted = F.format_string(pattern, value) if pattern else value.cast("string")
    return F.when(value.isNull(), "null").otherwise(formatted)


def format_message(template: str, *values: ColumnOrName) -> Column:
    """Fill the ``%s`` placeholders in ``template`` with ``values``, in order."""
    return F.format_string(template, *(format_value(value) for value in values))
