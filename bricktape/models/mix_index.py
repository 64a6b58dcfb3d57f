"""A monthly property price index, adjusted for the mix of blocks and building classes sold.

Log price per square foot is fitted as a group effect plus a month effect. There are as many groups
as blocks, but their effects can be eliminated exactly (Frisch and Waugh, 1933). That leaves one
equation per month, whose terms Spark sums over all groups::

    sales * effect - overlap @ effect = excess

A month's ``excess`` is the sum of its sales' deviations from their group means. Its ``overlap`` with
another month sums, over its sales, the fraction of their group that sold in that other month. The
matrix is never materialized: each group computes its part of the product within its own row, and
only monthly sums are shuffled.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bricktape.functions.columns import array_literal, label_index
from bricktape.functions.real_estate import price_per_sqft, sale_month
from bricktape.storage.scratch import checkpoint

COMPARABLE_GROUP = ("borough", "block", "building_class_category")

_RESIDUAL_TOLERANCE = 1e-13
# Without rounding errors, conjugate gradients need at most one step per month.
_MAX_STEPS_PER_MONTH = 10

OverlapProduct = Callable[[np.ndarray], np.ndarray]


def mix_adjusted_index(sales: DataFrame) -> DataFrame:
    """Compute each month's ``price_index``: 100 in the first, null if not connected to the first."""
    groups = checkpoint(_aggregate_monthly_cells(sales))
    months = _aggregate_monthly_totals(groups).toArrow().sort_by("month")
    indexed_groups = checkpoint(_with_month_numbers(groups, months["month"].to_numpy()))
    overlap_matvec = partial(_overlap_product, indexed_groups)

    is_connected = _find_connected_months(overlap_matvec, len(months))
    effects = _solve_month_effects(
        overlap_matvec,
        months["sales"].to_numpy(),
        months["excess"].to_numpy(),
        is_connected,
    )
    index = pa.array(100 * np.exp(effects), mask=~is_connected)
    result = months.drop_columns("excess").append_column("price_index", index)
    return sales.sparkSession.createDataFrame(result)


def _aggregate_monthly_cells(sales: DataFrame) -> DataFrame:
    """Return each group's size, mean and array of ``cells``: one per month, not per sale."""
    cells = (
        sales.dropna(subset=list(COMPARABLE_GROUP))
        .groupBy(*COMPARABLE_GROUP, sale_month())
        .agg(F.count("*").alias("sales"), F.sum(F.ln(price_per_sqft())).alias("summed"))
    )
    return cells.groupBy(*COMPARABLE_GROUP).agg(
        F.sum("sales").alias("size"),
        (F.sum("summed") / F.sum("sales")).alias("mean"),
        F.collect_list(F.struct("month", "sales", "summed")).alias("cells"),
    )


def _aggregate_monthly_totals(groups: DataFrame) -> DataFrame:
    excess = F.col("summed") - F.col("sales") * F.col("mean")
    by_month = groups.select("mean", F.inline("cells")).groupBy("month")
    return by_month.agg(F.sum("sales").alias("sales"), F.sum(excess).alias("excess"))


def _with_month_numbers(groups: DataFrame, months: np.ndarray) -> DataFrame:
    cells = F.transform(
        "cells",
        lambda cell: cell.withField(
            "month", label_index(months, cell.month)
        ).dropFields("summed"),
    )
    return groups.select("size", cells.alias("cells"))


def _overlap_product(groups: DataFrame, values: np.ndarray) -> np.ndarray:
    """Compute ``overlap @ values``. One value per month is few enough to inline as a literal."""
    month_values = array_literal(values, "double")
    weighted_sum = F.aggregate(
        "cells",
        F.lit(0.0),
        lambda acc, cell: acc + cell.sales * F.get(month_values, cell.month),
    )
    products = (
        groups.withColumn("mean_value", weighted_sum / F.col("size"))
        .select("mean_value", F.inline("cells"))
        .groupBy("month")
        .agg(F.sum(F.col("sales") * F.col("mean_value")))
    )
    return np.array([product for _, product in sorted(products.collect())])


def _find_connected_months(overlap_matvec: OverlapProduct, n_months: int) -> np.ndarray:
    """Return a mask of the months reachable from the first month in the overlap graph."""
    is_connected = np.arange(n_months) == 0
    while not is_connected.all():
        is_reachable = overlap_matvec(is_connected.astype(float)) > 0
        if is_reachable.sum() == is_connected.sum():
            break
        is_connected = is_reachable
    return is_connected


def _solve_month_effects(
    overlap_matvec: OverlapProduct,
    sales: np.ndarray,
    excess: np.ndarray,
    is_connected: np.ndarray,
) -> np.ndarray:
    """Solve for connected months' effects by preconditioned conjugate gradients; the first is 0."""
    is_free = is_connected & (np.arange(len(is_connected)) > 0)
    effects = np.zeros(len(is_connected))
    residual = excess * is_free
    direction = residual / sales
    error = initial_error = residual @ direction
    for _ in range(1 + _MAX_STEPS_PER_MONTH * len(is_connected)):
        if error <= _RESIDUAL_TOLERANCE**2 * initial_error:
            return effects
        matrix_product = (sales * direction - overlap_matvec(direction)) * is_free
        step_size = error / (direction @ matrix_product)
        effects += step_size * direction
        residual -= step_size * matrix_product
        error, previous_error = residual @ (residual / sales), error
        direction = residual / sales + error / previous_error * direction
    raise ArithmeticError("the month effects of the mix-adjusted index don't converge")
