"""Publish stored prices as live feed messages."""

import time
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, timestamp_seconds

from wickline.catalog import query
from wickline.defaults import LIVE_YEARS, MESSAGES_PER_SECOND
from wickline.functions.dates import utc_day, within_years
from wickline.functions.numbers import floor_divide
from wickline.operators.ordering import numbered
from wickline.sources.messages import price_payload
from wickline.sources.streams import Topic, write_topic
from wickline.sources.tables import DAILY_PRICES, TICK_MESSAGES
from wickline.storage.files import Files
from wickline.storage.scratch import create_scratch_folder


def schedule_messages(
    prices: DataFrame,
    years: tuple[int, int] = LIVE_YEARS,
    per_second: int = MESSAGES_PER_SECOND,
    nulls_as_empty: bool = True,
) -> DataFrame:
    """Build one pass of the feed: a JSON payload per price row in `years`, numbered from 0 by day and row_id.

    `slot` is a message's scheduled offset in seconds from the start of the pass. Nulls are written as empty strings.
    If `nulls_as_empty` is false they are JSON nulls, which distinguishes a missing ticker from an empty one.
    """
    if per_second < 1:
        raise ValueError(f"per_second must be at least 1, not {per_second}")
    live_prices = prices.filter(within_years("trade_ts", years)).withColumn(
        "trade_date", utc_day("trade_ts")
    )
    columns = (
        "row_id",
        "ticker",
        "trade_date",
        price_payload(nulls_as_empty).alias("payload"),
    )
    messages = numbered(live_prices, ["trade_date", "row_id"], "position", keep=columns)
    seq = col("position") - 1
    return messages.select(
        seq.alias("seq"), floor_divide(seq, per_second).alias("slot"), "*"
    ).drop("position")


def next_message_id(spark: SparkSession, target: Topic | str) -> int:
    """Return an id above all previous ones: max msg_id + 1 for a folder, or the time in nanoseconds for a topic."""
    if isinstance(target, Topic):
        return time.time_ns()
    if not Files(spark).exists(target):
        return 0
    sent_messages = spark.read.schema(TICK_MESSAGES.schema).parquet(target)
    return sent_messages.agg(coalesce(F.max("msg_id") + 1, lit(0))).first()[0]


def send_messages(
    schedule: DataFrame, target: Topic | str, first_id: int, start: datetime
) -> None:
    """Write scheduled messages to a topic or append them to a folder, with msg_id incrementing from `first_id`.

    For a folder, msg_ts is `start` plus the message's scheduled offset, in whole seconds. A topic assigns its own
    timestamps, and its records are keyed by ticker.
    """
    msg_id = (col("seq") + first_id).alias("msg_id")
    if isinstance(target, Topic):
        write_topic(
            schedule.select(msg_id, col("ticker").alias("key"), "payload"), target
        )
        return
    messages = schedule.select(
        msg_id,
        timestamp_seconds(col("slot") + int(start.timestamp())).alias("msg_ts"),
        col("payload").cast("binary"),
    )
    messages.write.mode("append").parquet(target)


def run_publish(
    prices: DataFrame,
    target: Topic | str,
    years: tuple[int, int] = LIVE_YEARS,
    per_second: int = MESSAGES_PER_SECOND,
) -> DataFrame:
    """Publish one pass to a topic or folder, with ids that follow those of earlier passes, and return its schedule."""
    schedule = schedule_messages(prices, years, per_second)
    send_messages(
        schedule,
        target,
        next_message_id(prices.sparkSession, target),
        datetime.now(UTC),
    )
    return schedule


@query
def publish_price_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the price rows for 2024 to 2026 as JSON messages in date order, at 100 per second."""
    return run_publish(
        DAILY_PRICES.read(spark, data_dir),
        create_scratch_folder(spark, "publish").child("messages"),
    )
