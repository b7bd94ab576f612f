"""Live feed health checks: schema drift, late arrivals, outages and replays."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    inline,
    lag,
    lit,
    max_by,
    min_by,
)

from wickline.catalog import query
from wickline.defaults import LIVE_START_DATE, REFRESH_SECONDS
from wickline.functions.dates import (
    MICROS_PER_SECOND,
    iso_date,
    micros_between,
    millis_between,
    period_start,
    utc_day,
)
from wickline.functions.json_text import json_field_types, json_skeleton, utf8_text
from wickline.operators.ordering import SLICE, with_range_slice, with_running_max
from wickline.operators.runs import cumulative_window, with_run_no
from wickline.sources.messages import TICK_FIELDS
from wickline.sources.tables import LIVE_TICKS, TICK_MESSAGES
from wickline.storage.scratch import materialize


def profile_fields(messages: DataFrame) -> DataFrame:
    """Profile each top-level field and value type: message count, time range and whether it is in the tick schema."""
    aggregates = [
        F.sum("message_count").alias("message_count"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    ]
    skeleton_stats = (
        messages.withColumns(
            {
                "message_count": lit(1),
                "first_ts": col("msg_ts"),
                "last_ts": col("msg_ts"),
            }
        )
        .groupBy(json_skeleton(utf8_text("payload")).alias("outline"))
        .agg(*aggregates)
    )
    return (
        skeleton_stats.select("*", inline(json_field_types("outline")))
        .groupBy("field_name", "value_kind")
        .agg(*aggregates)
        .withColumn("in_schema", col("field_name").isin(*TICK_FIELDS))
    )


def measure_delays(ticks: DataFrame, very_late_ms: int = 60_000) -> DataFrame:
    """Compute per-minute lateness and redelivery metrics. Delay is relative to the max event time seen on arrival.

    The largest max_delay_ms is the lateness that a watermark on this feed must allow.
    """
    deduplicated_ticks = ticks.groupBy("tick_id", "msg_ts").agg(
        count("*").alias("deliveries")
    )
    delay_ms = millis_between("msg_ts", "newest_ts")
    return (
        with_running_max(deduplicated_ticks, "tick_id", "msg_ts", "newest_ts")
        .groupBy(period_start("msg_ts", 60).alias("minute_start"))
        .agg(
            count("*").alias("tick_count"),
            count_if(delay_ms > 0).alias("late_ticks"),
            count_if(delay_ms > very_late_ms).alias("very_late_ticks"),
            F.max(delay_ms).alias("max_delay_ms"),
            F.sum(col("deliveries") - 1).alias("redelivered_rows"),
        )
    )


def find_outages(
    ticks: DataFrame, threshold_seconds: int = REFRESH_SECONDS
) -> DataFrame:
    """Find feed-wide gaps between ticks that exceed `threshold_seconds`.

    No outage fits inside a period of `threshold_seconds`, so only each period's first and last tick are needed.
    Gaps are detected between periods within each day, and then between days.
    """
    time_bounds = F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
    timestamps = ticks.select(
        col("msg_ts").alias("first_ts"), col("msg_ts").alias("last_ts")
    )
    periods = timestamps.groupBy(period_start("first_ts", threshold_seconds)).agg(
        *time_bounds
    )
    periods = periods.withColumn("day", utc_day("first_ts"))

    def find_gaps(spans: DataFrame, *partition_cols: str) -> DataFrame:
        previous_end = lag("last_ts").over(
            Window.partitionBy(*partition_cols).orderBy("first_ts")
        )
        return spans.select(
            previous_end.alias("outage_start"), col("first_ts").alias("outage_end")
        )

    return (
        find_gaps(periods, "day")
        .unionByName(find_gaps(periods.groupBy("day").agg(*time_bounds)))
        .filter(
            micros_between("outage_start", "outage_end")
            > threshold_seconds * MICROS_PER_SECOND
        )
        .withColumn("silent_ms", millis_between("outage_start", "outage_end"))
    )


def split_into_passes(
    ticks: DataFrame, live_start_date: date = LIVE_START_DATE
) -> DataFrame:
    """Summarise each ticker's replay passes. In event-time order, a new pass starts when the trade date decreases.

    Passes are detected within range-partitioned slices and then merged across slice boundaries.
    """
    valid_ticks = (
        ticks.select("ticker", "msg_ts", "tick_id", iso_date("trade_date").alias("day"))
        .filter(col("ticker").isNotNull() & (col("day") >= live_start_date))
        .distinct()
    )
    partial_passes = materialize(_find_passes_within_slices(valid_ticks), "pass-pieces")
    double_counted_days = count_if((col("run_no") == 1) & col("continues_day"))
    return (
        partial_passes.join(
            _compute_slice_boundaries(partial_passes), ["ticker", SLICE]
        )
        .groupBy(
            "ticker",
            (col("passes_before") + col("run_no")).cast("int").alias("pass_no"),
        )
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            (F.sum("day_count") - double_counted_days).alias("day_count"),
            F.sum("tick_count").alias("tick_count"),
        )
    )


def _find_passes_within_slices(ticks: DataFrame) -> DataFrame:
    slice_window = Window.partitionBy("ticker", SLICE).orderBy("msg_ts", "tick_id")
    sliced_ticks = with_range_slice(ticks, ["ticker", "msg_ts", "tick_id"]).withColumn(
        "day_before", lag("day").over(slice_window)
    )
    return (
        with_run_no(sliced_ticks, slice_window, col("day") < col("day_before"))
        .groupBy("ticker", SLICE, "run_no")
        .agg(
            F.min("msg_ts").alias("start_ts"),
            F.max("msg_ts").alias("end_ts"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            count_if(~col("day").eqNullSafe(col("day_before"))).alias("day_count"),
            count("*").alias("tick_count"),
        )
    )


def _compute_slice_boundaries(partial_passes: DataFrame) -> DataFrame:
    """For each ticker and slice, count the passes completed before it and flag whether it continues a trade date."""
    slices = partial_passes.groupBy("ticker", SLICE).agg(
        min_by("first_date", "run_no").alias("opening_date"),
        max_by("last_date", "run_no").alias("closing_date"),
        F.max("run_no").alias("runs"),
    )
    window = Window.partitionBy("ticker").orderBy(SLICE)
    with_date_diff = slices.withColumn(
        "step", datediff("opening_date", lag("closing_date").over(window))
    )
    cumulative_passes = F.sum("runs").over(cumulative_window(window)) - count_if(
        col("step") >= 0
    ).over(cumulative_window(window))
    return with_date_diff.select(
        "ticker",
        SLICE,
        (cumulative_passes - col("runs")).alias("passes_before"),
        (col("step") == 0).alias("continues_day"),
    )


@query
def message_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: the fields and value types in the messages, and which fields the stream drops."""
    return profile_fields(TICK_MESSAGES.read(spark, data_dir))


@query
def late_tick_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late and duplicate ticks to help choose a watermark delay for live metrics."""
    return measure_delays(LIVE_TICKS.read(spark, data_dir))


@query
def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals in which the entire feed had no ticks for longer than one dashboard refresh."""
    return find_outages(LIVE_TICKS.read(spark, data_dir))


@query
def replay_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each replay pass of the looping feed per ticker."""
    return split_into_passes(LIVE_TICKS.read(spark, data_dir))
