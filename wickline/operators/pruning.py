"""Filters that prune a table scan to the days or minutes affected by a batch of changes."""

from collections.abc import Iterable
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from wickline.functions.numbers import floor_divide

# An inclusive (start, end) range.
Span = tuple[int, int]

_MAX_SPANS = 32


def collect_distinct_days(df: DataFrame, column: str) -> list[date | None]:
    """Collect the distinct values of a date column. Dates have bounded cardinality, so this is safe for the driver."""
    return [row[0] for row in df.select(column).distinct().collect()]


def on_days(column: str, days: list[date | None]) -> Column:
    """Build a predicate matching any of `days`. Unlike a join, literals let the scan skip files and pages."""
    date_literals = ", ".join(
        f"DATE '{day.isoformat()}'" for day in days if day is not None
    )
    predicate = (
        expr(f"`{column}` IN ({date_literals})") if date_literals else lit(False)
    )
    return predicate | col(column).isNull() if None in days else predicate


def build_minute_range_filter(df: DataFrame, column: str) -> Column:
    """Build a filter of a few literal ranges covering an epoch-minute column. Collects one row per hour."""
    hourly_bounds = (
        df.groupBy(floor_divide(column, 60)).agg(F.min(column), F.max(column)).collect()
    )
    spans = coalesce_spans((start, end) for _, start, end in hourly_bounds)
    return any_of(col(column).between(start, end) for start, end in spans)


def coalesce_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge non-overlapping spans into at most `_MAX_SPANS` for a scan filter, preserving only the widest gaps."""
    spans = sorted(spans)
    gaps = sorted(
        ((spans[i][0] - spans[i - 1][1], i) for i in range(1, len(spans))), reverse=True
    )
    start_indices = [0, *sorted(i for width, i in gaps[: _MAX_SPANS - 1] if width > 1)]
    return [
        (spans[start][0], spans[end - 1][1])
        for start, end in zip(start_indices, [*start_indices[1:], len(spans)])
        if spans
    ]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Evaluates to false if there are none."""
    return reduce(or_, conditions, lit(False))


def filter_by_keys(
    left: DataFrame, right: DataFrame, keys: Iterable[str], how: str
) -> DataFrame:
    """Filter `left` by the keys in `right` using a null-safe 'left_semi' or 'left_anti' join."""
    right_keys = right.select(*[col(key).alias(f"_wanted_{key}") for key in keys])
    return left.join(
        right_keys, [col(key).eqNullSafe(col(f"_wanted_{key}")) for key in keys], how
    )
