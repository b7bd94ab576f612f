"""End-to-end live pipeline: publish, ingest, land, and merge with history."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, max_by

from wickline.catalog import query
from wickline.defaults import LIVE_YEARS
from wickline.functions.dates import iso_date
from wickline.functions.numbers import sum_or_zero
from wickline.jobs.publish import next_message_id, schedule_messages, send_messages
from wickline.operators.bars import build_history_candles, merge_live_and_history
from wickline.sources.landed import filter_chartable_ticks
from wickline.sources.tables import DAILY_PRICES
from wickline.storage.scratch import create_scratch_folder
from wickline.streaming.ingest import read_ingested, start_ingest
from wickline.streaming.runner import AVAILABLE_NOW_TRIGGER


def run_live_pipeline(
    prices: DataFrame,
    messages_path: str,
    landing_path: str,
    passes: int = 2,
    years: tuple[int, int] = LIVE_YEARS,
) -> DataFrame:
    """Replay the prices in `years` through the feed `passes` times and return a chart summary per ticker.

    The ingest stream stops after each pass and resumes from its checkpoint for the next.
    """
    spark = prices.sparkSession
    schedule = schedule_messages(prices, years, nulls_as_empty=False)
    first_id = next_message_id(spark, messages_path)
    messages_per_pass = schedule.count()
    for pass_index in range(passes):
        send_messages(
            schedule,
            messages_path,
            first_id + pass_index * messages_per_pass,
            datetime.now(UTC),
        )
        start_ingest(
            spark, messages_path, landing_path, "earliest", AVAILABLE_NOW_TRIGGER
        ).awaitTermination()
    return summarise_charts(
        prices, read_ingested(spark, landing_path), date(years[0], 1, 1)
    )


def summarise_charts(prices: DataFrame, ingested: DataFrame, cutoff: date) -> DataFrame:
    """Return each ticker's landed row count and the date coverage, last close and total volume of its series."""
    live_ticks = filter_chartable_ticks(
        ingested.withColumn("trade_date", iso_date("trade_date"))
    )
    return (
        merge_live_and_history(
            build_history_candles(prices, cutoff), live_ticks, ["msg_id"]
        )
        .groupBy("ticker")
        .agg(
            F.sum("live_rows").alias("landed_rows"),
            count_if(col("trade_date") < cutoff).alias("history_days"),
            count_if(col("trade_date") >= cutoff).alias("live_days"),
            F.max("trade_date").alias("last_date"),
            max_by("close_price", "trade_date").alias("last_close"),
            sum_or_zero("volume").alias("total_volume"),
        )
    )


@query
def history_to_series_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each ticker's chart after two passes of the feed are published, ingested and merged with history."""
    scratch = create_scratch_folder(spark, "live-path")
    return run_live_pipeline(
        DAILY_PRICES.read(spark, data_dir),
        scratch.child("messages"),
        scratch.child("landing"),
    )
