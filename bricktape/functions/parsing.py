"""Parsers for raw string columns. Invalid values become null instead of raising an error."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from bricktape.functions.columns import ColumnOrName, as_column

# A plain cast would also accept "5d", "1e3", "NaN" and "2017-3-9". Use \z as the end anchor
# because $ also matches before a trailing newline.
_NUMBER_PATTERN = r"^ *[+-]?[0-9]{1,15}(\.[0-9]+)? *\z"
_ISO_DATE_PATTERN = r"^ *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_number(text: ColumnOrName, *, drop_commas: bool = False) -> Column:
    """Parse a plain decimal number as a double, allowing a sign and surrounding spaces."""
    text = F.replace(text, F.lit(",")) if drop_commas else as_column(text)
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def parse_unsigned_int(text: ColumnOrName, max_digits: int) -> Column:
    """Parse an unsigned integer of at most ``max_digits`` digits as a bigint."""
    text = as_column(text)
    return F.when(
        text.rlike(rf"^ *[0-9]{{1,{max_digits}}} *\z"), text.try_cast("bigint")
    )


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid leading ``YYYY-MM-DD`` date, ignoring any time component."""
    text = as_column(text)
    return F.when(
        text.rlike(_ISO_DATE_PATTERN),
        F.substring(F.ltrim(text), 1, 10).try_cast("date"),
    )


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinities with null. Spark sorts NaN and +inf above all finite values."""
    value = as_column(value)
    return F.when(F.abs(value) < float("inf"), value)


def code_to_label(code: ColumnOrName, labels: Mapping[int | str, str]) -> Column:
    """Map a code to its label, or to null if the code is unknown."""
    code = as_column(code)
    (first_code, first_label), *rest = labels.items()
    label = F.when(code == first_code, first_label)
    for other_code, other_label in rest:
        label = label.when(code == other_code, other_label)
    return label
