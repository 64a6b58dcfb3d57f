"""Robust outlier tests based on medians and quartiles, which are insensitive to extreme values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bricktape.functions.columns import ColumnOrName, as_column
from bricktape.functions.stats import MAD_TO_SIGMA
from bricktape.operators.quantiles import exact_quantiles

# Prevents floating-point error in a logarithm from flagging a value that lies exactly on a fence.
FENCE_TOLERANCE = 1e-9


def with_robust_z(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``robust_z``: the deviation from the group median in MAD-based standard deviations.

    The score is 0 when the group's MAD is 0, and null for a null value. Each group is processed
    in one task, so use this only for groups of bounded size, such as one ticker's trading days.
    """
    group_window = Window.partitionBy(*group_cols)
    deviation = F.col("_deviation")
    z_score = F.coalesce(
        F.try_divide(deviation, MAD_TO_SIGMA * F.col("_mad")), F.lit(0.0)
    )
    return (
        df.withColumn(
            "_deviation", F.col(value_col) - F.median(value_col).over(group_window)
        )
        .withColumn("_mad", F.median(F.abs(deviation)).over(group_window))
        .select(*df.columns, F.when(deviation.isNotNull(), z_score).alias("robust_z"))
    )


def with_fences(quartiles: DataFrame, reach: float) -> DataFrame:
    """Add Tukey fences, ``reach`` interquartile ranges beyond the columns ``q1`` and ``q3``."""
    margin = reach * (F.col("q3") - F.col("q1"))
    return quartiles.withColumns(
        {"low_fence": F.col("q1") - margin, "high_fence": F.col("q3") + margin}
    )


def compute_tukey_fences(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: ColumnOrName,
    *,
    reach: float,
    min_peers: int
) -> DataFrame:
    """Compute exact quartiles and fences for each group with at least ``min_peers`` values."""
    quartiles = exact_quantiles(
        df, group_cols, value_col, {"q1": 0.25, "q3": 0.75}, min_rows=min_peers
    )
    return with_fences(quartiles.withColumnRenamed("rows", "peers"), reach)


def fence_side(value_col: ColumnOrName) -> Column:
    """Return ``below`` or ``above`` for a value outside its row's fences, otherwise null."""
    value_col = as_column(value_col)
    is_below = value_col < F.col("low_fence") - FENCE_TOLERANCE
    is_above = value_col > F.col("high_fence") + FENCE_TOLERANCE
    return F.when(is_below, "below").when(is_above, "above")
