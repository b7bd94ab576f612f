"""Select the first or last records by an ordering. Partial aggregation reduces hot keys before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct, when
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from wickline.functions.columns import ColumnOrName, as_column

_FIXED_WIDTH_TYPES = (BooleanType, DateType, NumericType, TimestampType)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the latest row per key according to `order_by`, with any `extra_aggs` appended as columns.

    A single ordering column must be non-null, and tied rows must be exact duplicates. With several, nulls sort first.
    """
    value_cols = [name for name in df.columns if name not in keys]
    grouped = df.groupBy(*keys)
    if len(order_by) == 1 and all(
        isinstance(df.schema[name].dataType, _FIXED_WIDTH_TYPES) for name in value_cols
    ):
        # Fixed-width types allow a hash aggregate. Others need a sort aggregate, which is cheapest on a single struct.
        latest = grouped.agg(
            *[max_by(name, order_by[0]).alias(name) for name in value_cols], *extra_aggs
        )
    else:
        row_struct = struct(
            *order_by, *[name for name in value_cols if name not in order_by]
        )
        latest = (
            grouped.agg(F.max(row_struct).alias("_latest"), *extra_aggs)
            .select("*", "_latest.*")
            .drop("_latest")
        )
    return latest.select(
        *df.columns, *[name for name in latest.columns if name not in df.columns]
    )


def first_non_null(value: ColumnOrName, *order_by: ColumnOrName) -> Column:
    """Aggregate to the first non-null value according to `order_by`."""
    return F.min(_sortable_struct(value, *order_by))["value"]


def last_non_null(value: ColumnOrName, *order_by: ColumnOrName) -> Column:
    """Aggregate to the last non-null value according to `order_by`."""
    return F.max(_sortable_struct(value, *order_by))["value"]


def _sortable_struct(value: ColumnOrName, *order_by: ColumnOrName) -> Column:
    value = as_column(value)
    return when(value.isNotNull(), struct(*order_by, value.alias("value")))
