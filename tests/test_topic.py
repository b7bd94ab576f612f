"""Tests for the keyed topic and for Kafka reads and writes. No broker is required."""

from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, now, spark_partition_id, when
from pyspark.sql.streaming import DataStreamReader

from tests.building import at, frame, price, make_price_df
from tests.comparing import assert_same_rows, assert_same_table, run_sql
from wickline.catalog import load_reference_sql
from wickline.jobs import publish
from wickline.sources.streams import (
    Topic,
    records_to_messages,
    read_topic,
    messages_to_records,
)
from wickline.sources.tables import TICK_MESSAGES
from wickline.storage.table import StoredTable
from wickline.streaming import keyed_topic

TOPIC = Topic("broker.invalid:9092", "prices")


def with_kafka_metadata(records_df):
    return records_df.withColumns(
        {
            "partition": lit(3),
            "offset": F.abs(F.hash("value")).cast("long"),
            "timestamp": now(),
        }
    )


def assert_valid_keyed_topic(received_df, data_dir: str) -> set[int]:
    expected = run_sql(load_reference_sql("keyed_message_order"), data_dir)
    assert_same_table(received_df.select(expected.column_names), expected)
    offsets_by_partition = defaultdict(list)
    partitions_by_key = defaultdict(set)
    for row in received_df.orderBy("msg_id").collect():
        offsets_by_partition[row.partition_no].append(row.partition_offset)
        partitions_by_key[row.message_key].add(row.partition_no)
    assert all(
        offsets == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )
    assert all(
        len(partitions) == 1
        for key, partitions in partitions_by_key.items()
        if key is not None
    )
    return set(offsets_by_partition)


def test_each_key_maps_to_one_partition_and_preserves_order(spark, medium_dir):
    assert assert_valid_keyed_topic(
        keyed_topic.stream_keyed_topic(spark, medium_dir), medium_dir
    ) == set(range(8))


def test_backlog_is_consumed_in_bounded_batches_across_restarts(
    spark, awkward_dir, tmp_path, monkeypatch
):
    messages_df = TICK_MESSAGES.read(spark, awkward_dir)
    output = str(tmp_path / "reader")
    original_commit = StoredTable.commit
    batch_sizes = []

    def commit_then_fail_once(table, df, number):
        batch_sizes.append(df.count())
        original_commit(table, df, number)
        if len(batch_sizes) == 7:
            raise OSError("the job is stopped")

    monkeypatch.setattr(StoredTable, "commit", commit_then_fail_once)
    keyed_topic.relay_messages(
        messages_df.filter("msg_id < 400"), f"{tmp_path}/topic", output, batch_limit=200
    )
    with pytest.raises(StreamingQueryException):
        keyed_topic.relay_messages(
            messages_df, f"{tmp_path}/topic", output, batch_limit=200
        )
    keyed_topic.relay_messages(
        messages_df, f"{tmp_path}/topic", output, batch_limit=200
    )

    received_df = keyed_topic.read_received(spark, output)
    assert_valid_keyed_topic(received_df, awkward_dir)
    assert max(batch_sizes) == 200
    out_of_order_df = keyed_topic.read_out_of_order_messages(spark, output)
    assert_same_table(
        out_of_order_df, received_df.filter("out_of_order").drop("out_of_order")
    )


def test_published_records_are_keyed_by_ticker_and_sent_in_order(
    spark, many_partitions, monkeypatch
):
    save_calls = []
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, **options: save_calls.append((writer._df, options)),
    )
    schedule_df = publish.schedule_messages(
        make_price_df(
            spark, [price("AB"[n % 2], f"2024-01-{n}") for n in range(10, 30)]
        )
    )
    publish.send_messages(schedule_df, TOPIC, first_id=100, start=at(0))
    ((records_df, options),) = save_calls
    assert (options["format"], options["topic"]) == ("kafka", "prices")

    received = records_to_messages(
        with_kafka_metadata(records_df), "key", spark_partition_id().alias("task")
    ).collect()
    assert_same_rows(
        schedule_df.select("seq", "ticker", "payload"),
        [(r.msg_id - 100, r.key, r.payload.decode()) for r in received],
    )
    for key in "AB":
        msg_ids, task_ids = zip(
            *[(row.msg_id, row.task) for row in received if row.key == key]
        )
        assert list(msg_ids) == sorted(msg_ids) and len(set(task_ids)) == 1


def test_id_and_timestamp_round_trip_and_fall_back_to_kafka_metadata(spark):
    messages_df = frame(
        spark, TICK_MESSAGES.schema, [(-1, at(0.000001), b"a"), (7, at(5), None)]
    )
    records_df = with_kafka_metadata(
        messages_to_records(keyed_topic.with_key_and_partition(messages_df, 8))
    )
    assert_same_table(records_to_messages(records_df), messages_df)
    no_headers_df = records_df.withColumn("headers", when(lit(False), col("headers")))
    assert (
        records_to_messages(no_headers_df)
        .select("msg_id", "msg_ts")
        .dropna()
        .distinct()
        .count()
        == 2
    )


def test_read_topic_limits_offsets_per_trigger(spark, monkeypatch):
    monkeypatch.setattr(DataStreamReader, "load", lambda reader, **options: options)
    options = read_topic(spark, TOPIC, "earliest", 500)
    assert (options["subscribe"], options["startingOffsets"]) == ("prices", "earliest")
    assert options["maxOffsetsPerTrigger"] == 500
