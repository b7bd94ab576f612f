"""Deduplicate a stream so that each tick is processed once, even if it arrives late or is redelivered.

Spark's built-in deduplication either keeps unbounded state or drops late data. Instead, seen IDs are stored in a
Parquet table sorted by event-time minute. A redelivered tick has the same timestamp, so a micro-batch reads only its
own minutes and its cost does not grow with the feed's history. Duplicates are combined map-side before the shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import unix_seconds
from pyspark.sql.streaming import StreamingQuery

from wickline.functions.numbers import floor_divide
from wickline.operators.pruning import build_minute_range_filter
from wickline.storage.table import TableSpec
from wickline.streaming.runner import Trigger, cached, start_foreach_batch

_SEEN_TICKS = TableSpec("minute bigint, tick_id bigint", sort_by=("minute",))


def start_deduplicated_stream(
    ticks: DataFrame,
    commit_batch: Callable[[DataFrame, Column, int], None],
    output: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Start a stream that calls `commit_batch(new_ticks, minute_filter, commit_number)` for each micro-batch.

    The ticks get a `minute` column (epoch minutes), and `minute_filter` prunes any table with that column to the
    batch's minutes. Seen IDs are committed last, so a retried batch either has the same new ticks or is already complete.
    """
    seen_table = _SEEN_TICKS.at(ticks.sparkSession, f"{output}/seen")

    def process_batch(batch_df: DataFrame, commit_number: int) -> None:
        with cached(batch_df):
            minute_filter = build_minute_range_filter(batch_df, "minute")
            with cached(
                batch_df.distinct().join(
                    seen_table.read().filter(minute_filter), "tick_id", "left_anti"
                )
            ) as new_ticks:
                commit_batch(new_ticks, minute_filter, commit_number)
                seen_table.commit(new_ticks, commit_number)

    minute = floor_divide(unix_seconds("msg_ts"), 60)
    return start_foreach_batch(
        ticks.withColumn("minute", minute), process_batch, output, trigger
    )
