"""Stock and property market constants, shared by the jobs as parameter defaults."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DateWindow:
    """An inclusive date range."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"window ends on {self.end}, before it starts on {self.start}"
            )

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1

    def contains(self, column: str) -> Column:
        return F.col(column).between(self.start, self.end)


# The twelve months that the sales export covers; prices are filtered to the same range.
ANALYSIS_WINDOW = DateWindow(date(2016, 9, 1), date(2017, 8, 31))

# New York City borough codes.
BOROUGHS = {1: "Manhattan", 2: "Bronx", 3: "Brooklyn", 4: "Queens", 5: "Staten Island"}

# Transfers below this price are gifts or administrative transfers, not market sales.
MIN_SALE_PRICE = 10_000

# Minimum row counts; a source with fewer rows is treated as truncated.
MIN_BARS_PER_TICKER = 200
MIN_SALES = 20_000

REIT_SECTOR = "Real Estate"
FINANCIAL_SECTOR = "Financials"
TRADING_DAYS_PER_YEAR = 252

# Window sizes, in bars, for the two moving averages and the volume baseline.
SHORT_AVERAGE_BARS = 7
LONG_AVERAGE_BARS = 30
VOLUME_BASELINE_BARS = 20
