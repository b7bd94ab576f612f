"""Ordered operations on groups that may be too large for one task.

A window function sorts each group in a single task. These operators range-partition on the full sort key instead,
which splits even one huge group into balanced, contiguous slices. Slices are processed in parallel and then
adjusted using aggregates of the preceding slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from wickline.functions.columns import ColumnOrName
from wickline.session import get_parallelism
from wickline.storage.scratch import materialize

SLICE = "_slice"

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_COUNTER_BITS = 33


def row_number_in_partition() -> Column:
    """Return the 1-based row number within the current Spark partition."""
    return monotonically_increasing_id() % (1 << _ROW_COUNTER_BITS) + 1


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with their 1-based rank in `place`.

    Spark applies the limit in every task before the shuffle, so a large group shuffles only `limit` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= limit)


def with_range_slice(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition into slices of similar size and add SLICE, a partition ID that is non-decreasing in `order_by`.

    Range boundaries are sampled. They are stable across task retries, but may differ between two evaluations of the
    result, so materialize it before reading it more than once.
    """
    return df.repartitionByRange(*order_by).withColumn(SLICE, spark_partition_id())


def numbered(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_col: str,
    keep: Sequence[ColumnOrName] = ("*",),
) -> DataFrame:
    """Select `keep` and append a global 1-based bigint row number. `order_by` must define a total order.

    The numbered rows are materialized, so `keep` is evaluated only once however often the result is read.
    """
    sorted_df = (
        df.repartitionByRange(*order_by).sortWithinPartitions(*order_by).select(*keep)
    )
    numbered_df = materialize(
        sorted_df.withColumns(
            {SLICE: spark_partition_id(), output_col: row_number_in_partition()}
        ),
        "numbered",
    )

    # One row per shuffle partition, so this is safe to sort in one task and to broadcast.
    preceding_count = F.sum("count").over(Window.orderBy(SLICE)) - col("count")
    offsets = (
        numbered_df.groupBy(SLICE)
        .count()
        .select(SLICE, preceding_count.alias("_offset"))
    )
    with_offsets = numbered_df.join(broadcast(offsets), SLICE)
    return with_offsets.select(
        *sorted_df.columns, (col(output_col) + col("_offset")).alias(output_col)
    )


def with_group_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group and the `group_size`. The keys must be non-null."""
    numbered_df = numbered(df, [*keys, *order_by], output_col)
    group_stats = numbered_df.groupBy(*keys).agg(
        F.min(output_col).alias("_first"), count("*").alias("group_size")
    )
    return (
        numbered_df.join(group_stats, list(keys))
        .withColumn(output_col, col(output_col) - col("_first") + 1)
        .drop("_first")
    )


def with_running_max(
    df: DataFrame, order_by: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the global running maximum of `value_col`, ordered by `order_by` and including the current row."""
    sliced_df = materialize(with_range_slice(df, [order_by]), "slices")

    # One row per shuffle partition, so this is safe to sort in one task and to broadcast.
    preceding_window = Window.orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    preceding_max = sliced_df.groupBy(SLICE).agg(
        F.max(F.max(value_col)).over(preceding_window).alias("_carried")
    )
    slice_running_max = F.max(value_col).over(
        Window.partitionBy(SLICE).orderBy(order_by)
    )
    with_preceding_max = _repartition_by_slice(sliced_df).join(
        broadcast(preceding_max), SLICE
    )
    return with_preceding_max.select(
        *df.columns, greatest(slice_running_max, "_carried").alias(output_col)
    )


def filter_with_previous(
    df: DataFrame, key: str, order_by: str, condition: Column
) -> DataFrame:
    """Return the rows matching `condition`, each with the preceding row of its group in the struct `previous`.

    `condition` may reference `previous`. `order_by` must be unique and non-null within a group. Adjacent rows are
    first compared within slices; only the matches and the rows on slice boundaries are shuffled again.
    """
    row_struct = struct(*[name for name in df.columns if name != key])
    slice_window = Window.partitionBy(key, SLICE).orderBy(order_by)
    is_interior = (
        lag(order_by).over(slice_window).isNotNull()
        & lead(order_by).over(slice_window).isNotNull()
    )
    # A group's boundary rows share a null slice ID, making the last row of a slice adjacent to the first of the next.
    return (
        with_range_slice(df, [key, order_by])
        .withColumns(
            {
                "previous": lag(row_struct).over(slice_window),
                SLICE: when(is_interior, col(SLICE)),
            }
        )
        .filter(col(SLICE).isNull() | condition)
        .withColumn(
            "previous", coalesce("previous", lag(row_struct).over(slice_window))
        )
        .filter(condition)
        .drop(SLICE)
    )


def _repartition_by_slice(df: DataFrame) -> DataFrame:
    """Repartition directly by slice ID. Hash partitioning would give some tasks several slices and others none."""
    return df.repartitionById(get_parallelism(df.sparkSession), SLICE)
