"""Column expressions for arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, array_max, array_position, expr, get, transform


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, no matter how often ``func`` and its nested lambdas reference it."""
    return get(transform(array(value), lambda bound: func(bound)), 0)


def argmax(values: Column) -> Column:
    """Return the zero-based index of the maximum value. Ties resolve to the first occurrence."""
    return (array_position(values, array_max(values)) - 1).cast("int")


def vector_sum(column: str, width: int) -> Column:
    """Aggregate an array column by element-wise sum. Null arrays count as zeros."""
    sum_exprs = ", ".join(f"coalesce(sum({column}[{i}]), 0D)" for i in range(width))
    return expr(f"array({sum_exprs})")


def array_to_columns(column: str, width: int, prefix: str) -> dict[str, Column]:
    """Expand an array column into columns named ``prefix_0``, ``prefix_1`` and so on."""
    return {f"{prefix}_{i}": expr(f"{column}[{i}]") for i in range(width)}
