"""Relay the feed through a partitioned topic keyed by ticker and report out-of-order messages.

A directory can emulate the topic. Each publish then writes a subdirectory of segments ordered by msg_id, each holding
at most one micro-batch. It becomes visible to consumers once Spark writes its `_SUCCESS` marker.
"""

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    length,
    lit,
    pmod,
    struct,
    when,
)

from wickline.catalog import query
from wickline.functions.json_text import parse_json_object, utf8_text
from wickline.functions.numbers import floor_divide
from wickline.operators.ordering import numbered, filter_with_previous, with_running_max
from wickline.operators.parsing import with_parsed
from wickline.sources.replay import replay_folders
from wickline.sources.streams import (
    Topic,
    default_batch_messages,
    records_to_messages,
    read_topic,
    write_topic,
)
from wickline.sources.tables import TICK_MESSAGES, create_empty_df
from wickline.storage.files import Files
from wickline.storage.scratch import materialize, create_scratch_folder, scratch_scope
from wickline.storage.table import TableSpec
from wickline.streaming.runner import AVAILABLE_NOW_TRIGGER, start_foreach_batch

TOPIC_PARTITIONS = 8

_RECORD_SCHEMA = f"{TICK_MESSAGES.schema}, key string, partition int, offset bigint"
_RECEIPT_SCHEMA = (
    "msg_id bigint, msg_ts timestamp_ltz, message_key string, payload_bytes bigint, partition_no int, "
    "partition_offset bigint, prev_msg_id bigint"
)
_RECEIVED = TableSpec(f"{_RECEIPT_SCHEMA}, out_of_order boolean")
_OUT_OF_ORDER = TableSpec(_RECEIPT_SCHEMA)

# The maximum message ID and timestamp seen so far for each key.
_HIGH_WATER_MARKS = TableSpec(
    "message_key string, msg_id bigint, msg_ts timestamp_ltz", keys=("message_key",)
)


def relay_messages(
    messages: DataFrame,
    target: Topic | str,
    output: str,
    num_partitions: int = TOPIC_PARTITIONS,
    batch_limit: int | None = None,
) -> None:
    """Publish unsent messages, then consume them in micro-batches of at most `batch_limit` messages.

    The topic's existing backlog is consumed first, so a restart does not lose or duplicate messages.
    """
    spark = messages.sparkSession
    batch_size = batch_limit or default_batch_messages(spark)
    receiver = _Receiver(spark, output)
    receiver.catch_up(target, batch_size)
    with scratch_scope():
        unsent_df = with_key_and_partition(
            messages.join(read_received(spark, output), "msg_id", "left_anti"),
            num_partitions,
        )
        if isinstance(target, Topic):
            write_topic(unsent_df, target)
        else:
            _append_to_folder(materialize(unsent_df, "unsent"), target, batch_size)
    receiver.catch_up(target, batch_size)


def with_key_and_partition(messages: DataFrame, num_partitions: int) -> DataFrame:
    """Add the payload's Ticker as `key` and its hash `partition`. Null keys are distributed evenly by msg_id."""
    keyed_df = with_parsed(
        messages,
        "key",
        parse_json_object(utf8_text("payload"), "Ticker string")["Ticker"],
    )
    partition_hash = when(col("key").isNull(), F.hash("msg_id")).otherwise(
        F.hash("key")
    )
    return keyed_df.withColumn("partition", pmod(partition_hash, lit(num_partitions)))


def read_received(spark: SparkSession, output: str) -> DataFrame:
    """Read all received messages with their partition, offset, previous msg_id for the key and out-of-order flag."""
    return _RECEIVED.at(spark, f"{output}/received").read()


def read_out_of_order_messages(spark: SparkSession, output: str) -> DataFrame:
    """Read messages whose timestamp is earlier than that of a message with the same key and a lower ID."""
    return _OUT_OF_ORDER.at(spark, f"{output}/out-of-order").read()


class _Receiver:
    def __init__(self, spark: SparkSession, output: str):
        self._spark, self._output = spark, output
        self._received = _RECEIVED.at(spark, f"{output}/received")
        self._report = _OUT_OF_ORDER.at(spark, f"{output}/out-of-order")
        self._fronts = _HIGH_WATER_MARKS.at(spark, f"{output}/fronts")

    def catch_up(self, source: Topic | str, batch_size: int) -> None:
        for stream_df in self._streams(source, batch_size):
            start_foreach_batch(
                stream_df, self._receive, self._output, AVAILABLE_NOW_TRIGGER
            ).awaitTermination()

    def _streams(self, source: Topic | str, batch_size: int) -> Iterable[DataFrame]:
        if isinstance(source, Topic):
            metadata_columns = col("key").cast("string"), "partition", "offset"
            return [
                records_to_messages(
                    read_topic(self._spark, source, "earliest", batch_size),
                    *metadata_columns,
                )
            ]
        unread_segments = _list_segments(self._spark, source)[
            self._fronts.last_commit() :
        ]
        return replay_folders(self._spark, source, unread_segments, _RECORD_SCHEMA)

    def _receive(self, records: DataFrame, commit_number: int) -> None:
        column_mapping = {
            "key": "message_key",
            "partition": "partition_no",
            "offset": "partition_offset",
        }
        batch_df = (
            records.withColumnsRenamed(column_mapping)
            .withColumn("payload_bytes", length("payload"))
            .drop("payload")
        )
        has_key = col("message_key").isNotNull()
        high_water_marks = self._fronts.read().join(
            batch_df.select("message_key").distinct(), "message_key", "left_semi"
        )
        keyed_df = batch_df.filter(has_key).unionByName(
            high_water_marks, allowMissingColumns=True
        )
        with scratch_scope():
            unkeyed_df = batch_df.filter(~has_key).withColumn(
                "out_of_order", lit(False)
            )
            received_df = _flag_out_of_order(keyed_df).unionByName(
                unkeyed_df, allowMissingColumns=True
            )
            received_df = materialize(
                received_df.filter(col("partition_no").isNotNull()), "receipts"
            )
            self._received.commit(received_df, commit_number)
            self._report.commit(received_df.filter("out_of_order"), commit_number)
        new_high_water_marks = keyed_df.groupBy("message_key").agg(
            F.max("msg_id").alias("msg_id"), F.max("msg_ts").alias("msg_ts")
        )
        self._fronts.commit(new_high_water_marks, commit_number)


def _flag_out_of_order(messages: DataFrame) -> DataFrame:
    """Add `out_of_order` and `prev_msg_id` per key, splitting hot keys into ranges to avoid skew.

    Both structs sort by key first, so the global running maximum resets at each new key.
    """
    sortable_df = messages.withColumns(
        {
            "place": struct("message_key", "msg_id"),
            "sent": struct("message_key", "msg_ts"),
        }
    )
    flagged_df = with_running_max(sortable_df, "place", "sent", "latest")
    flagged_df = flagged_df.select(
        *messages.columns, (col("latest.msg_ts") > col("msg_ts")).alias("out_of_order")
    )
    lagged_df = filter_with_previous(flagged_df, "message_key", "msg_id", lit(True))
    return lagged_df.withColumn("prev_msg_id", col("previous.msg_id")).drop("previous")


def _append_to_folder(records: DataFrame, folder: str, batch_size: int) -> None:
    spark = records.sparkSession
    segments = [f"{folder}/{name}" for name in _list_segments(spark, folder)]
    reader = spark.read.schema(_RECORD_SCHEMA).options(recursiveFileLookup=True)
    existing_df = (
        reader.parquet(*segments)
        if segments
        else create_empty_df(spark, _RECORD_SCHEMA)
    )
    ranked_df = numbered(records, ["partition", "msg_id"], "rank")
    # One row per topic partition, so this is safe to broadcast.
    first_ranks = ranked_df.groupBy("partition").agg(F.min("rank").alias("first_rank"))
    start_offsets = broadcast(
        first_ranks.join(existing_df.groupBy("partition").count(), "partition", "left")
    )
    offset = col("rank") - col("first_rank") + coalesce("count", lit(0))
    with_offsets_df = ranked_df.join(start_offsets, "partition").select(
        *records.columns, offset.alias("offset")
    )
    segment = floor_divide(col("rank") - 1, batch_size)
    segmented_df = (
        numbered(with_offsets_df, ["msg_id"], "rank")
        .withColumn("segment", segment)
        .drop("rank")
    )
    segmented_df.write.partitionBy("segment").parquet(
        f"{folder}/{len(segments):012d}-{uuid.uuid4().hex}"
    )


def _list_segments(spark: SparkSession, folder: str) -> list[str]:
    """List the segment paths of all completed writes, oldest first, relative to `folder`."""
    fs, segments = Files(spark), []
    for subdir in fs.names(folder):
        if "_SUCCESS" in (entries := fs.names(f"{folder}/{subdir}")):
            segments += [
                f"{subdir}/segment={n}"
                for n in range(sum(name.startswith("segment=") for name in entries))
            ]
    return segments


@query
def stream_keyed_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay messages through a ticker-keyed topic and return each with its partition, offset and out-of-order flag."""
    scratch_folder = create_scratch_folder(spark, "keyed-topic")
    relay_messages(
        TICK_MESSAGES.read(spark, data_dir),
        scratch_folder.child("topic"),
        scratch_folder.child("reader"),
    )
    return read_received(spark, scratch_folder.child("reader"))
