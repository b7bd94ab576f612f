"""Speed layer ingestion: land topic messages as ticks, with or without validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    make_valid_utf8,
    timestamp_micros,
    unix_micros,
    unix_millis,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from wickline.catalog import query
from wickline.functions.candles import CANDLE_COLUMNS
from wickline.sources.messages import TICK_FIELDS, parse_messages, rejection_reason
from wickline.sources.streams import StartAt, Topic, stream_messages
from wickline.sources.tables import (
    CANDLE_FIELDS,
    TICK_MESSAGES,
    input_exists,
    create_empty_df,
)
from wickline.storage.files import get_checkpoint_path
from wickline.storage.scratch import create_scratch_folder
from wickline.storage.table import StoredTable, TableSpec
from wickline.streaming.runner import (
    REFRESH_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    cached,
    start_foreach_batch,
)

_ENVELOPE = "msg_id bigint, msg_ts timestamp_ltz"
_TICK_COLUMNS = ("msg_id", "msg_ts", "trade_date", "ticker", *CANDLE_COLUMNS)
_LINE_SCHEMA = (
    "msg_id bigint, msg_micros bigint, "
    "Date string, Ticker string, Open double, High double, Low double, Close double, Volume bigint"
)

_ACCEPTED = TableSpec(f"{_ENVELOPE}, trade_date date, ticker string, {CANDLE_FIELDS}")
_QUARANTINE = TableSpec(f"{_ENVELOPE}, ticker string, reason string, payload binary")


def start_ingest(
    spark: SparkSession,
    source: Topic | str,
    output: str,
    start_at: StartAt = "latest",
    trigger: Trigger = REFRESH_TRIGGER,
) -> StreamingQuery:
    """Append one JSON line per message to the landing directory `output`, exactly once.

    Each line contains the msg_id, the timestamp in epoch microseconds and the candlestick fields under their source
    names. No validation is applied; fields that cannot be parsed are omitted.
    """
    ticks = parse_messages(
        stream_messages(spark, source, get_checkpoint_path(output), start_at)
    ).select(*_TICK_COLUMNS)
    lines = ticks.withColumn("msg_ts", unix_micros("msg_ts")).toDF(
        "msg_id", "msg_micros", *TICK_FIELDS
    )
    return (
        lines.writeStream.format("json")
        .trigger(**trigger)
        .start(output, checkpointLocation=get_checkpoint_path(output))
    )


def read_ingested(spark: SparkSession, output: str) -> DataFrame:
    """Read the ticks committed by `start_ingest`. Return an empty DataFrame if it has never run."""
    return scan_ingested(spark, output).select(*_TICK_COLUMNS)


def scan_ingested(spark: SparkSession, output: str) -> DataFrame:
    """Read committed ticks with their file name and modification time. Skip purged files still in the sink log."""
    if input_exists(spark, output):
        metadata_columns = "_metadata.file_name", unix_millis(
            "_metadata.file_modification_time"
        )
        lines = (
            spark.read.options(ignoreMissingFiles=True)
            .json(output, _LINE_SCHEMA)
            .select("*", *metadata_columns)
        )
    else:
        lines = create_empty_df(
            spark, f"{_LINE_SCHEMA}, file_name string, file_millis bigint"
        )
    return lines.toDF(*_TICK_COLUMNS, "file_name", "file_millis").withColumn(
        "msg_ts", timestamp_micros("msg_ts")
    )


def get_validation_tables(
    spark: SparkSession, output: str
) -> tuple[StoredTable, StoredTable]:
    """Return the accepted table (typed ticks) and the quarantine table (rejected messages with reason and payload)."""
    return _ACCEPTED.at(spark, f"{output}/accepted"), _QUARANTINE.at(
        spark, f"{output}/quarantine"
    )


def get_recovered_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of ticks accepted after repair. It has its own commit log because the stream may be running."""
    return _ACCEPTED.at(spark, f"{output}/accepted/recovered")


def start_validation(
    spark: SparkSession,
    source: Topic | str,
    output: str,
    start_at: StartAt = "latest",
    trigger: Trigger = REFRESH_TRIGGER,
) -> StreamingQuery:
    """Validate each message as a candlestick and append it to either the accepted table or the quarantine table."""
    accepted_table, quarantine_table = get_validation_tables(spark, output)
    is_rejected = col("reason").isNotNull()
    validated_df = (
        parse_messages(
            stream_messages(spark, source, get_checkpoint_path(output), start_at)
        )
        .withColumn("reason", rejection_reason())
        .select(
            *_TICK_COLUMNS, "reason", when(is_rejected, col("payload")).alias("payload")
        )
    )

    def process_batch(batch_df: DataFrame, commit_number: int) -> None:
        with cached(batch_df):
            accepted_table.commit(batch_df.filter(~is_rejected), commit_number)
            quarantine_table.commit(batch_df.filter(is_rejected), commit_number)

    return start_foreach_batch(validated_df, process_batch, output, trigger)


def read_accepted(spark: SparkSession, output: str) -> DataFrame:
    """Read all valid ticks, including those recovered from quarantine."""
    accepted_table, _ = get_validation_tables(spark, output)
    return accepted_table.read().union(get_recovered_table(spark, output).read())


def read_unrecovered_messages(spark: SparkSession, output: str) -> DataFrame:
    """Read quarantined messages that have not been recovered, with their rejection reason and raw payload."""
    _, quarantine_table = get_validation_tables(spark, output)
    return quarantine_table.read().join(
        get_recovered_table(spark, output).read(), "msg_id", "left_anti"
    )


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Read the messages still in quarantine, with each payload decoded to valid UTF-8 text."""
    return read_unrecovered_messages(spark, output).withColumn(
        "payload", make_valid_utf8(col("payload").cast("string"))
    )


def read_verdicts(spark: SparkSession, output: str) -> DataFrame:
    """Return each message's validation result: whether it was accepted and, if not, the rejection reason."""
    all_messages = read_accepted(spark, output).unionByName(
        read_unrecovered_messages(spark, output), allowMissingColumns=True
    )
    return all_messages.select(
        "msg_id", "ticker", col("reason").isNull().alias("accepted"), "reason"
    )


@query
def stream_ingest_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest stream end to end and return every parsed message from the JSON landing directory."""
    output = create_scratch_folder(spark, "ingest").path
    start_ingest(
        spark, TICK_MESSAGES.path(data_dir), output, "earliest", AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return read_ingested(spark, output)


@query
def stream_validate_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the validation stream and return whether each message was accepted or why it was quarantined."""
    output = create_scratch_folder(spark, "validation").path
    start_validation(
        spark, TICK_MESSAGES.path(data_dir), output, "earliest", AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return read_verdicts(spark, output)
