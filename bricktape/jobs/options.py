"""Configuration shared by the load jobs."""

from dataclasses import dataclass

from bricktape import domain
from bricktape.cleaning.lineage import REAL_DATA


@dataclass(frozen=True)
class LoadOptions:
    """Options for reading and validating source data.

    ``strict`` enforces the minimum row counts and fails on issues that are otherwise only logged.
    ``multiline`` allows CSV records and JSON pages to span multiple lines.
    """

    window: domain.DateWindow = domain.ANALYSIS_WINDOW
    min_price: float = domain.MIN_SALE_PRICE
    data_source: str = REAL_DATA
    strict: bool = False
    min_bars_per_ticker: int = domain.MIN_BARS_PER_TICKER
    min_sales: int = domain.MIN_SALES
    multiline: bool = False


DEFAULT_OPTIONS = LoadOptions()
