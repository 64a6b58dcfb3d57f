"""Weights that correct the footage filter's bias, using iterative proportional fitting (raking).

Flats rarely report square footage, so cleaning drops far more rows in some boroughs and building
classes than in others. The weights make the retained sales match all priced records on each margin.

A weight is the product of one factor per margin. Boroughs and months have low cardinality, so their
factors are inlined as literals in each iteration's query. Classes may have high cardinality; each
is one row that computes its factor from an array of its cells. An iteration is thus one aggregation.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bricktape.cleaning.sales import has_borough_and_date
from bricktape.domain import MIN_SALE_PRICE
from bricktape.functions.columns import array_literal, label_index
from bricktape.functions.real_estate import sale_month
from bricktape.storage.scratch import checkpoint

MARGINS = ("borough", "building_class_category", "month")
RAKING_ITERATIONS = 20


def compute_raking_weights(
    export_rows: DataFrame,
    sales: DataFrame,
    *,
    min_price: float = MIN_SALE_PRICE,
    iterations: int = RAKING_ITERATIONS,
) -> DataFrame:
    """Compute the ``weight`` of a sale in each borough, building class and month."""
    if iterations < 1:
        raise ValueError("raking takes at least one sweep")
    cells = checkpoint(_cells(export_rows, sales, min_price))
    grid = cells.groupBy("borough", "month").sum("sales", "target").collect()
    boroughs, borough_indices = np.unique(
        [row.borough for row in grid], return_inverse=True
    )
    months, month_indices = np.unique([row.month for row in grid], return_inverse=True)
    # Per borough and month: the sale count weighted by class factor, and the priced record count.
    weighted_counts, target_counts = np.zeros((2, len(boroughs), len(months)))
    weighted_counts[borough_indices, month_indices] = [
        row["sum(sales)"] for row in grid
    ]
    target_counts[borough_indices, month_indices] = [row["sum(target)"] for row in grid]

    grid_index = label_index(boroughs, "borough") * len(months) + label_index(
        months, "month"
    )
    cell = F.struct("borough", "month", "sales", grid_index.alias("slot"))
    classes = checkpoint(
        cells.groupBy("building_class_category").agg(
            F.sum("target").alias("target"),
            F.collect_list(F.when(F.col("sales") > 0, cell)).alias("cells"),
        )
    )

    month_factors = np.ones(len(months))
    for _ in range(iterations):
        borough_factors = _safe_divide(
            target_counts.sum(axis=1), weighted_counts @ month_factors
        )
        scaled = _with_class_factor(classes, np.outer(borough_factors, month_factors))
        sums = scaled.groupBy("slot").agg(F.sum(F.col("sales") * F.col("class_factor")))
        for flat_index, weighted_sales in sums.collect():
            weighted_counts.flat[flat_index] = weighted_sales
        month_factors = _safe_divide(
            target_counts.sum(axis=0), borough_factors @ weighted_counts
        )

    weight = F.col("class_factor") * _lookup_grid_value(
        np.outer(borough_factors, month_factors), F.col("slot")
    )
    return scaled.select(*MARGINS, "sales", weight.alias("weight"))


def _cells(export_rows: DataFrame, sales: DataFrame, min_price: float) -> DataFrame:
    priced = export_rows.filter(
        has_borough_and_date() & (F.col("sale_price") >= min_price)
    )
    cell_keys = ["borough", "building_class_category", sale_month()]
    return (
        priced.select(*cell_keys, F.lit(False).alias("kept"))
        .unionByName(sales.select(*cell_keys, F.lit(True).alias("kept")))
        .dropna(subset="building_class_category")
        .groupBy(*MARGINS)
        .agg(
            F.count_if("kept").alias("sales"),
            F.count_if(~F.col("kept")).alias("target"),
        )
    )


def _with_class_factor(classes: DataFrame, other_factors: np.ndarray) -> DataFrame:
    """Return one row per cell, with the factor that scales its class to the target count."""
    weighted_total = F.aggregate(
        "cells",
        F.lit(0.0),
        lambda acc, cell: acc
        + cell.sales * _lookup_grid_value(other_factors, cell.slot),
    )
    with_factor = classes.withColumn(
        "class_factor", F.try_divide("target", weighted_total)
    )
    return with_factor.select(
        "building_class_category", "class_factor", F.inline("cells")
    )


def _lookup_grid_value(grid: np.ndarray, flat_index: Column) -> Column:
    return F.get(array_literal(grid.ravel(), "double"), flat_index)


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.ones(len(numerator)), where=denominator > 0
    )
