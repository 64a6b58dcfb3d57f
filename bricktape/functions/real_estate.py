"""Column expressions for property sales tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bricktape.functions.dates import year_month

# Building-class codes of one- and two-family homes.
HOUSE_CLASS_PREFIXES = ("01 ", "02 ")


def price_per_sqft() -> Column:
    return F.try_divide("sale_price", "gross_sqft")


def sale_month() -> Column:
    return year_month("sale_date").alias("month")


def is_house() -> Column:
    return F.substring("building_class_category", 1, 3).isin(*HOUSE_CLASS_PREFIXES)


def is_office() -> Column:
    """Return whether the building class contains "OFFICE" (ASCII case-insensitive)."""
    return F.col("building_class_category").rlike("(?i)OFFICE")
