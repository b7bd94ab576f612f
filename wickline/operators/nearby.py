"""Linear-time aggregates over a fixed range before or after each row, partitioned by position.

A sliding range frame recomputes the whole frame for every row and keeps each key in one task; a self-join emits
every pair in range. Instead, positions are bucketed into cells as wide as the range. A row's range then covers part
of its own cell and part of an adjacent one, and both can be computed as running aggregates within a cell.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    when,
)

from wickline.functions.numbers import floor_divide


class Measure(NamedTuple):
    """A column, its aggregate function, and a function that merges two partial aggregates."""

    column: str
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def max_measure(column: str) -> Measure:
    """Build a measure for the maximum of `column`; null if the range is empty."""
    return Measure(column, F.max, greatest)


def total(column: str) -> Measure:
    """Build a measure for the sum of `column`; zero if the range is empty."""
    return Measure(
        column,
        F.sum,
        lambda left, right: coalesce(left, lit(0)) + coalesce(right, lit(0)),
    )


def with_range_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    position: Column,
    distance: int,
    before: Mapping[str, Measure] | None = None,
    after: Mapping[str, Measure] | None = None,
) -> DataFrame:
    """Add named measures over rows with the same key that are 1 to `distance` positions before or after each row.

    `position` is an integer. Rows at the same position are excluded from both ranges; callers must pre-aggregate
    them to one row, which bounds a cell's row count by its width.
    """
    measures_by_side = {
        side: measures for side, measures in ((-1, before), (1, after)) if measures
    }
    replicated = rows.withColumn(
        "_side", explode(lit([0, *measures_by_side]))
    ).withColumns(
        {
            "_cell": floor_divide(position, distance) - col("_side"),
            "_offset": pmod(position, distance),
        }
    )
    by_cell = Window.partitionBy(*keys, "_cell")
    ascending = by_cell.orderBy("_offset")
    descending = by_cell.orderBy(desc("_offset"))

    results = {}
    for side, measures in measures_by_side.items():
        current_window, adjacent_window = (
            (ascending, descending) if side < 0 else (descending, ascending)
        )
        current_frame = current_window.rangeBetween(Window.unboundedPreceding, -1)
        adjacent_frame = adjacent_window.rangeBetween(Window.unboundedPreceding, 0)
        for name, (column, aggregate, combine) in measures.items():
            results[name] = combine(
                aggregate(when(col("_side") == 0, col(column))).over(current_frame),
                aggregate(when(col("_side") == side, col(column))).over(adjacent_frame),
            )
    return (
        replicated.withColumns(results)
        .filter(col("_side") == 0)
        .drop("_side", "_cell", "_offset")
    )
