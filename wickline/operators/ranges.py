"""Aggregation of daily rows over many date ranges at once, without a range join.

Days are pre-aggregated into aligned blocks of 1, 2, 4, ... days (dyadic intervals). Any range is the disjoint union
of at most two blocks of each length, so an ordinary equi-join matches it to a logarithmic number of rows per group,
however long it is and however many ranges overlap it.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, unix_date, when

from wickline.functions.numbers import floor_divide

RANGE_KEY = ("start_date", "end_date")

_CALENDAR_DAYS = (date.max - date.min).days + 1


def aggregate_over_ranges(
    daily_df: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    max_days: int = _CALENDAR_DAYS,
) -> DataFrame:
    """Return one row per range and `keys` group with data in it, with all columns of `ranges` and the aggregates.

    `daily_df` has one row per trade_date and group. `ranges` holds distinct, inclusive (start_date, end_date) pairs
    spanning at most `max_days` days. `aggregates` are reapplied to their own results, so they must be mergeable
    (such as sum, min and max) and aliased to their input column names.
    """
    block_lengths = lit([1 << level for level in range(max_days.bit_length())])
    range_blocks = (
        ranges.withColumn("length", explode(block_lengths))
        .withColumn("block", explode(_edge_blocks()))
        .filter(col("block").isNotNull())
    )
    block_aggregates = (
        daily_df.withColumn("length", explode(block_lengths))
        .groupBy(
            *keys,
            "length",
            floor_divide(unix_date("trade_date"), col("length")).alias("block")
        )
        .agg(*aggregates)
    )
    return (
        block_aggregates.join(range_blocks, ["length", "block"])
        .groupBy(*keys, *ranges.columns)
        .agg(*aggregates)
    )


def _edge_blocks() -> Column:
    """Return a range's first and last block of a given length, each null if a longer block in the range covers it."""
    start_block = floor_divide(unix_date("start_date") - 1, col("length")) + 1
    stop_block = floor_divide(unix_date("end_date") + 1, col("length"))
    return array(
        when((start_block < stop_block) & (start_block % 2 != 0), start_block),
        when((start_block < stop_block) & (stop_block % 2 != 0), stop_block - 1),
    )
