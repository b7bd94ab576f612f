"""Helpers for starting streams that commit their micro-batches to stored tables."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wickline.defaults import REFRESH_SECONDS
from wickline.session import defaults_applied, get_parallelism
from wickline.storage.files import get_checkpoint_path

# Keyword arguments for `DataStreamWriter.trigger`.
Trigger = Mapping[str, str | bool]
REFRESH_TRIGGER: Trigger = {"processingTime": f"{REFRESH_SECONDS} seconds"}
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}


def start_foreach_batch(
    stream_df: DataFrame,
    commit_batch: Callable[[DataFrame, int], None],
    output: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Start a stream that calls `commit_batch(rows, commit_number)` for each micro-batch.

    Commit numbers start at 1. A micro-batch retried after a failure has the same rows and the same commit number.
    """
    writer = (
        stream_df.writeStream.foreachBatch(
            lambda rows, batch_id: commit_batch(rows, batch_id + 1)
        )
        .option("checkpointLocation", get_checkpoint_path(output))
        .trigger(**trigger)
    )
    # Spark does not always coalesce a micro-batch's small shuffle partitions. A stream captures this config at startup.
    with defaults_applied(
        stream_df.sparkSession,
        {"spark.sql.shuffle.partitions": str(get_parallelism(stream_df.sparkSession))},
    ):
        return writer.start()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse within the block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
