"""Streaming sources: Kafka topics and folders of incoming files."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    unix_millis,
)

from wickline.functions.columns import ColumnOrName
from wickline.session import get_parallelism
from wickline.sources.tables import TICK_MESSAGES, select_schema_columns
from wickline.storage.files import Files

BATCH_BYTES_PER_TASK = 128 * 1024**2
BATCH_MESSAGES_PER_TASK = 500_000
_MAX_TOPIC_PARTITIONS = 1 << 16

# Kafka record headers for the message's sequence number in the feed and its send time in microseconds.
_ID_HEADER, _TIME_HEADER = "msg_id", "msg_micros"

StartAt = Literal["earliest", "latest"]


@dataclass(frozen=True)
class Topic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath."""

    servers: str
    name: str


def default_batch_bytes(spark: SparkSession) -> int:
    """Return the micro-batch size in bytes that gives each task about one input split."""
    return BATCH_BYTES_PER_TASK * get_parallelism(spark)


def default_batch_messages(spark: SparkSession) -> int:
    """Return the message count per micro-batch, roughly equivalent to `default_batch_bytes`."""
    return BATCH_MESSAGES_PER_TASK * get_parallelism(spark)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    batch_bytes: int | None = None,
    **options: str,
) -> DataFrame:
    """Stream Parquet files, oldest first, in micro-batches of at most `batch_bytes` (or a single larger file)."""
    if not Files(spark).is_folder(path):
        # Use a glob so the path can also end in a single file, a list of names or a folder that does not exist yet.
        parent, separator, name = path.rstrip("/").rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    # By default Spark skips files more than a week older than the newest one, which could drop restored files.
    options |= {
        "maxFileAge": "36500d",
        "maxBytesPerTrigger": str(batch_bytes or default_batch_bytes(spark)),
    }
    return select_schema_columns(
        spark.readStream.schema(schema).options(**options).parquet(path), schema
    )


def stream_messages(
    spark: SparkSession, source: Topic | str, checkpoint: str, start_at: StartAt
) -> DataFrame:
    """Stream messages (msg_id, msg_ts, payload) from a Kafka topic or a folder of Parquet files.

    `start_at` applies only to the first run; 'latest' skips messages sent before it. On restart, the stream
    resumes from its `checkpoint`.
    """
    if start_at not in ("earliest", "latest"):
        raise ValueError(f"start_at must be 'earliest' or 'latest', not {start_at!r}")
    if isinstance(source, Topic):
        return records_to_messages(
            read_topic(spark, source, start_at, default_batch_messages(spark))
        )

    fs = Files(spark)
    start_marker = f"{checkpoint}/first-start"
    if start_at == "latest" and not fs.exists(checkpoint):
        fs.create(start_marker)
    messages = stream_files(spark, source, TICK_MESSAGES.schema)
    if fs.exists(start_marker):
        return messages.filter(
            unix_millis("_metadata.file_modification_time")
            >= fs.modified_ms(start_marker)
        )
    return messages


def read_topic(
    spark: SparkSession, topic: Topic, start_at: StartAt, max_offsets: int
) -> DataFrame:
    """Stream a Kafka topic in micro-batches of at most `max_offsets` records, regardless of backlog size."""
    options = {
        "kafka.bootstrap.servers": topic.servers,
        "subscribe": topic.name,
        "startingOffsets": start_at,
    }
    return spark.readStream.load(
        format="kafka", includeHeaders=True, maxOffsetsPerTrigger=max_offsets, **options
    )


def write_topic(messages: DataFrame, topic: Topic) -> None:
    """Publish messages to a topic using `messages_to_records`. The idempotent producer preserves order on retries."""
    options = {
        "kafka.bootstrap.servers": topic.servers,
        "topic": topic.name,
        "kafka.enable.idempotence": "true",
    }
    messages_to_records(messages).write.save(format="kafka", mode="append", **options)


def messages_to_records(messages: DataFrame) -> DataFrame:
    """Convert messages (msg_id, payload, `key`, and optionally msg_ts and `partition`) to Kafka sink records.

    Kafka preserves per-key order only within one producer, so each key is written by a single task in msg_id order.
    """

    def build_header(name: str, value: Column) -> Column:
        return struct(
            lit(name).alias("key"), value.cast("string").cast("binary").alias("value")
        )

    headers = [build_header(_ID_HEADER, col("msg_id"))]
    if "msg_ts" in messages.columns:
        headers.append(build_header(_TIME_HEADER, unix_micros("msg_ts")))
    ordered = messages.repartition(
        coalesce("key", col("msg_id").cast("string"))
    ).sortWithinPartitions("msg_id")
    return ordered.select(
        *[name for name in ("key", "partition") if name in messages.columns],
        col("payload").cast("binary").alias("value"),
        array(*headers).alias("headers"),
    )


def records_to_messages(records: DataFrame, *extra_cols: ColumnOrName) -> DataFrame:
    """Convert Kafka records to messages, appending `extra_cols`.

    The ID and timestamp come from the publisher's headers. For other producers, they fall back to the record timestamp
    and an ID derived from the offset and partition, which is unique and increases within a partition.
    """

    def get_header(name: str) -> Column:
        first_match = get(F.filter("headers", lambda header: header["key"] == name), 0)
        return first_match["value"].cast("string").try_cast("bigint")

    fallback_id = col("offset") * _MAX_TOPIC_PARTITIONS + col("partition")
    return records.select(
        coalesce(get_header(_ID_HEADER), fallback_id).alias("msg_id"),
        coalesce(timestamp_micros(get_header(_TIME_HEADER)), "timestamp").alias(
            "msg_ts"
        ),
        col("value").alias("payload"),
        *extra_cols,
    )
