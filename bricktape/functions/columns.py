"""Small helpers for combining column expressions."""

import json
import operator
from collections.abc import Iterable, Mapping
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def any_null(names: Iterable[str]) -> Column:
    return any_of(F.col(name).isNull() for name in names)


def is_true(condition: ColumnOrName) -> Column:
    """Return ``condition``, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def count_by_condition(conditions: Mapping[str, Column]) -> list[Column]:
    """Return one aggregate per named condition, counting the matching rows."""
    return [F.count_if(condition).alias(name) for name, condition in conditions.items()]


def total(column: ColumnOrName) -> Column:
    """Sum ``column``, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(column), F.lit(0))


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array with the name of each condition that the row matches."""
    return F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in conditions.items()))
    )


def array_literal(values: np.ndarray, element_type: str) -> Column:
    """Build an array literal from one JSON string, since ``lit`` makes a JVM call per value."""
    return F.from_json(F.lit(json.dumps(values.tolist())), f"array<{element_type}>")


def label_index(labels: np.ndarray, label: ColumnOrName) -> Column:
    """Return the zero-based index of ``label`` in the constant array ``labels``."""
    return (
        F.array_position(array_literal(labels, "string"), as_column(label)) - 1
    ).cast("int")
