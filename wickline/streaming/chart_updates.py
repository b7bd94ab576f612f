"""Compute the updates in each requested chart's next refresh from the request and tick streams.

A stream-stream join would be skewed, pairing every request for a hot ticker with each of its ticks in one task, and an
outer join requires a watermark that drops late data. Instead, both streams are appended to an event log, and each
micro-batch recomputes only the requests that its rows can affect.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from wickline.catalog import query
from wickline.defaults import REFRESH_SECONDS
from wickline.functions.dates import MICROS_PER_SECOND
from wickline.functions.numbers import floor_divide, is_finite
from wickline.operators.nearby import max_measure, total, with_range_aggregates
from wickline.sources.replay import stream_table
from wickline.sources.tables import LIVE_TICKS, VIEW_REQUESTS
from wickline.storage.scratch import create_scratch_folder
from wickline.storage.table import TableSpec
from wickline.streaming.runner import (
    REFRESH_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    start_foreach_batch,
)

_REFRESH_MICROS = REFRESH_SECONDS * MICROS_PER_SECOND

# Each row is either a request or a tick; `time` is in epoch microseconds.
_EVENTS = TableSpec(
    "ticker string, time bigint, request_id bigint, tick_id bigint, close_price double",
    sort_by=("time",),
)
_UPDATES = TableSpec(
    "request_id bigint, ticker string, update_count bigint, last_tick_id bigint, last_close double",
    keys=("request_id",),
)


def compute_refresh_updates(requests: DataFrame, ticks: DataFrame) -> DataFrame:
    """For each request, return its ticker's tick count and latest tick in the refresh interval that follows it."""
    unique_requests = requests.select("ticker", "time", "request_id").distinct()
    candidate_ticks = (
        _filter_by_bucket_offset(ticks, unique_requests, cells=[0, 1])
        .select("ticker", "time", "tick_id", "close_price")
        .distinct()
    )
    events_by_time = (
        unique_requests.unionByName(candidate_ticks, allowMissingColumns=True)
        .groupBy("ticker", "time")
        .agg(
            count("request_id").alias("requests"),
            count("tick_id").alias("ticks"),
            F.max("tick_id").alias("tick_id"),
            max_by("close_price", "tick_id").alias("close_price"),
        )
        .withColumn(
            "tick", when(col("ticks") > 0, struct("time", "tick_id", "close_price"))
        )
    )
    lookahead_aggs = {"update_count": total("ticks"), "last": max_measure("tick")}
    aggregated_df = with_range_aggregates(
        events_by_time, ["ticker"], col("time"), _REFRESH_MICROS, after=lookahead_aggs
    )
    return unique_requests.join(
        aggregated_df.filter(col("requests") > 0), ["ticker", "time"]
    ).select(
        "request_id",
        "ticker",
        "update_count",
        col("last.tick_id").alias("last_tick_id"),
        col("last.close_price").alias("last_close"),
    )


def start_chart_updates(
    requests: DataFrame,
    ticks: DataFrame,
    output: str,
    trigger: Trigger = REFRESH_TRIGGER,
) -> StreamingQuery:
    """Incrementally maintain `compute_refresh_updates` for all chart requests, however the two streams interleave."""
    event_log = _EVENTS.at(ticks.sparkSession, f"{output}/events")
    updates_table = _UPDATES.at(ticks.sparkSession, f"{output}/updates")
    chart_requests = requests.filter(col("panel") == "chart").select(
        "ticker", unix_micros("requested_ts").alias("time"), "request_id"
    )
    valid_ticks = ticks.filter(is_finite("close_price")).select(
        "ticker", unix_micros("msg_ts").alias("time"), "tick_id", "close_price"
    )
    events = chart_requests.unionByName(valid_ticks, allowMissingColumns=True).filter(
        col("ticker").isNotNull()
    )

    def process_batch(batch_df: DataFrame, commit_number: int) -> None:
        event_log.commit(batch_df, commit_number)
        min_time, max_time = batch_df.agg(F.min("time"), F.max("time")).first()
        if min_time is None:
            return
        window_events = event_log.read().filter(
            col("time").between(min_time - _REFRESH_MICROS, max_time + _REFRESH_MICROS)
        )
        affected_requests = _filter_by_bucket_offset(
            window_events.filter(
                col("request_id").isNotNull() & (col("time") <= max_time)
            ),
            batch_df,
            cells=[-1, 0],
        )
        updates_table.commit(
            compute_refresh_updates(
                affected_requests, window_events.filter(col("tick_id").isNotNull())
            ),
            commit_number,
        )

    return start_foreach_batch(events, process_batch, output, trigger)


def read_chart_updates(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per processed chart request, including requests with no updates."""
    return _UPDATES.at(spark, f"{output}/updates").read()


def _filter_by_bucket_offset(
    df: DataFrame, reference_df: DataFrame, cells: list[int]
) -> DataFrame:
    """Semi-join `df` on ticker and refresh-interval bucket, shifting `reference_df` by each offset in `cells`."""
    join_keys = (
        reference_df.select(
            "ticker", _cell().alias("cell"), explode(lit(cells)).alias("step")
        )
        .select("ticker", (col("cell") + col("step")).alias("cell"))
        .distinct()
    )
    return (
        df.withColumn("cell", _cell())
        .join(join_keys, ["ticker", "cell"], "left_semi")
        .drop("cell")
    )


def _cell() -> Column:
    return floor_divide("time", _REFRESH_MICROS)


@query
def stream_chart_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tick count and latest tick for each requested chart's next refresh."""
    output = create_scratch_folder(spark, "chart-updates").path
    requests = stream_table(spark, data_dir, VIEW_REQUESTS)
    ticks = stream_table(spark, data_dir, LIVE_TICKS)
    start_chart_updates(
        requests, ticks, output, AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return read_chart_updates(spark, output)
