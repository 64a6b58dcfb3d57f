"""Registry of named queries. Each is a function that takes a SparkSession and a data directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bricktape.cleaning import queries as cleaning
from bricktape.jobs import queries as jobs
from bricktape.models import queries as models
from bricktape.plans import queries as plans
from bricktape.quality import queries as quality
from bricktape.streaming import queries as streaming

NamedQuery = Callable[[SparkSession, str], DataFrame]

NAMED_QUERIES: dict[str, NamedQuery] = {
    name: member
    for module in (jobs, cleaning, quality, plans, models, streaming)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and inspect.getmodule(member) is module
    and name[0] != "_"
}

# Primary sort column for reports best ordered by one metric; a "-" prefix means descending.
_DISPLAY_SORT_KEYS = {
    "borough_price_levels": "-avg_psf",
    "busiest_neighborhoods": "-sales",
    "cumulative_return_rank": "return_rank",
    "flagged_moves_by_day": "-tickers_flagged",
    "last_day_closes": "-close_price",
    "latest_scorecard": "worst_first",
    "new_construction_by_borough": "-pct_new",
    "psf_flags_by_class": "-flagged_pct",
    "psf_review_queue": "-price_per_sqft",
    "quality_by_dimension": "avg_pass_pct",
    "reit_first_to_last_change": "pct_change",
    "sale_anomaly_model": "-anomaly_score",
    "sector_mean_returns": "-avg_daily_return_pct",
    "ticker_trading_days": "trading_days",
}


def sort_for_display(query_name: str, df: DataFrame) -> DataFrame:
    """Sort a query result by its primary sort key, using all columns as tie-breakers.

    Queries don't sort their own output, since most results are only stored or joined.
    """
    sort_key = _DISPLAY_SORT_KEYS.get(query_name, df.columns[0])
    primary_order = (
        F.desc(sort_key[1:]) if sort_key.startswith("-") else F.asc(sort_key)
    )
    return df.orderBy(primary_order, *df.columns)
