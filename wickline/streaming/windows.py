"""Live tick metrics over event-time windows.

Windows use msg_ts rather than the trade date, which jumps backwards whenever the feed restarts. Every job deduplicates
redelivered ticks and never drops late data. Each micro-batch aggregates its new ticks and merges the partial aggregates
into the matching stored windows, so the tables are the only state.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    explode,
    lag,
    lit,
    sequence,
    sqrt,
    struct,
    timestamp_seconds,
    try_divide,
    var_pop,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from wickline.catalog import query
from wickline.defaults import TOP_COUNT
from wickline.functions.dates import MICROS_PER_SECOND, micros_between, period_start
from wickline.functions.numbers import is_positive, percent_change
from wickline.operators.ordering import top_per_group
from wickline.operators.runs import with_run_no
from wickline.sources.replay import stream_table
from wickline.sources.tables import LIVE_TICKS
from wickline.storage.scratch import create_scratch_folder
from wickline.storage.table import StoredTable, TableSpec
from wickline.streaming.new_ticks import start_deduplicated_stream
from wickline.streaming.runner import REFRESH_TRIGGER, AVAILABLE_NOW_TRIGGER, Trigger

SESSION_GAP_SECONDS = 60

_TIMED_PRICE = "struct<msg_ts: timestamp_ltz, tick_id: bigint, close_price: double>"


def _minute_table_spec(key_field: str, measure_fields: str = "") -> TableSpec:
    schema = ", ".join(
        filter(None, ("minute bigint", key_field, "tick_count bigint", measure_fields))
    )
    return TableSpec(schema, keys=("minute", key_field.split()[0]), sort_by=("minute",))


_TICK_RATE = _minute_table_spec("second_start timestamp_ltz")
_TICKER_COUNTS = _minute_table_spec("ticker string")
_MOST_ACTIVE = _minute_table_spec("place int", "ticker string")
_CANDLES = _minute_table_spec(
    "ticker string",
    f"first {_TIMED_PRICE}, last {_TIMED_PRICE}, min_price double, max_price double",
)
_MOMENTS = _minute_table_spec(
    "ticker string",
    "mean_price double, squares double, min_price double, max_price double",
)
_ACTIVE_SPANS = _minute_table_spec(
    "ticker string", "first_ts timestamp_ltz, last_ts timestamp_ltz"
)


class _Measure(NamedTuple):
    """A partial aggregate of new ticks, and a function that merges it with the stored value, given the column name."""

    of_ticks: Column
    merged: Callable[[str], Column]


def start_tick_rate(
    ticks: DataFrame, output: str, trigger: Trigger = REFRESH_TRIGGER
) -> StreamingQuery:
    """Maintain the tick count per second, regardless of tick content."""
    bucketed_ticks = ticks.select(
        "tick_id", "msg_ts", period_start("msg_ts", 1).alias("second_start")
    )
    return _start_window_aggregation(bucketed_ticks, _TICK_RATE, {}, output, trigger)


def read_tick_rate(spark: SparkSession, output: str) -> DataFrame:
    """Return the tick count for each second with at least one tick."""
    return _TICK_RATE.at(spark, output).read().drop("minute")


def start_most_active(
    ticks: DataFrame,
    output: str,
    trigger: Trigger = REFRESH_TRIGGER,
    count: int = TOP_COUNT,
) -> StreamingQuery:
    """Maintain the top `count` tickers by tick count per minute. Only the affected minutes are re-ranked."""
    counts_table = _TICKER_COUNTS.at(ticks.sparkSession, f"{output}/counts")
    ranking_table = _MOST_ACTIVE.at(ticks.sparkSession, output)

    def upsert_batch(new_ticks: DataFrame, is_affected: Column, batch_no: int) -> None:
        counts_table.commit(
            _merge_window_aggregates(counts_table, {}, new_ticks, is_affected), batch_no
        )
        top_tickers = top_per_group(
            counts_table.read().filter(is_affected),
            ["minute"],
            [desc("tick_count"), "ticker"],
            count,
        )
        ranking_table.commit(top_tickers, batch_no)

    return start_deduplicated_stream(
        _filter_with_ticker(ticks), upsert_batch, output, trigger
    )


def read_most_active(spark: SparkSession, output: str) -> DataFrame:
    """Return each minute's most active tickers, with their rank and ticks per second."""
    rate = (col("tick_count") / 60).alias("ticks_per_second")
    return (
        _MOST_ACTIVE.at(spark, output)
        .read()
        .select(_minute_start(), "place", "ticker", "tick_count", rate)
    )


def start_minute_candles(
    ticks: DataFrame, output: str, trigger: Trigger = REFRESH_TRIGGER
) -> StreamingQuery:
    """Maintain the open, high, low and close (OHLC) prices per ticker and minute."""
    timed_price = struct("msg_ts", "tick_id", "close_price")
    measures = {
        "first": _Measure(F.min(timed_price), F.min),
        "last": _Measure(F.max(timed_price), F.max),
        **_min_max_price_measures(),
    }
    return _start_window_aggregation(
        _filter_valid_prices(ticks), _CANDLES, measures, output, trigger
    )


def read_minute_candles(spark: SparkSession, output: str) -> DataFrame:
    """Return the one-minute candles, including those for the minute in progress."""
    first_price, last_price = (
        col(f"{name}.close_price").alias(f"{name}_price") for name in ("first", "last")
    )
    candles = _CANDLES.at(spark, output).read()
    return candles.select(
        "ticker",
        _minute_start(),
        first_price,
        "max_price",
        "min_price",
        last_price,
        "tick_count",
    )


def start_sliding_volatility(
    ticks: DataFrame, output: str, trigger: Trigger = REFRESH_TRIGGER
) -> StreamingQuery:
    """Maintain the mean price and sum of squared deviations per ticker and minute, for rollup into any window size."""

    def merge_squared_deviations(name: str) -> Column:
        weight = F.min("tick_count") / F.sum("tick_count") * F.max("tick_count")
        return F.sum(name) + (F.max("mean_price") - F.min("mean_price")) ** 2 * weight

    measures = {
        "mean_price": _Measure(avg("close_price"), _weighted_mean),
        "squares": _Measure(
            var_pop("close_price") * F.count("*"), merge_squared_deviations
        ),
        **_min_max_price_measures(),
    }
    return _start_window_aggregation(
        _filter_valid_prices(ticks), _MOMENTS, measures, output, trigger
    )


def read_sliding_volatility(
    spark: SparkSession, output: str, minutes: int = 5
) -> DataFrame:
    """Return the price mean, standard deviation and range per ticker and sliding window with at least two ticks.

    Windows are `minutes` long and slide by one minute. Open windows are included.
    """
    window_starts = explode(sequence(col("minute") - minutes + 1, "minute"))
    moments = _MOMENTS.at(spark, output).read().withColumn("minute", window_starts)
    window = Window.partitionBy("ticker", "minute")
    tick_count = col("tick_count")
    mean_delta = col("mean_price") - F.sum(col("mean_price") * tick_count).over(
        window
    ) / F.sum(tick_count).over(window)
    min_price = F.min("min_price")
    max_price = F.max("max_price")
    variance = try_divide(F.sum("squares"), F.sum(tick_count) - 1)
    return (
        moments.withColumn("squares", col("squares") + tick_count * mean_delta**2)
        .groupBy("ticker", "minute")
        .agg(
            F.sum(tick_count).alias("tick_count"),
            _weighted_mean("mean_price").alias("mean_price"),
            when(min_price < max_price, sqrt(variance))
            .otherwise(0.0)
            .alias("price_stddev"),
            percent_change(min_price, max_price).alias("range_pct"),
        )
        .filter(tick_count >= 2)
        .withColumn("minute", _minute_start())
        .withColumnRenamed("minute", "window_start")
    )


def start_sessions(
    ticks: DataFrame, output: str, trigger: Trigger = REFRESH_TRIGGER
) -> StreamingQuery:
    """Maintain each ticker's activity per minute, which `read_sessions` merges into sessions.

    Spark's session windows would send all ticks of a hot ticker to one task and would not emit open sessions.
    A ticker's ticks within a minute always share a session, so they can be pre-aggregated losslessly before the shuffle.
    """
    measures = {
        "first_ts": _Measure(F.min("msg_ts"), F.min),
        "last_ts": _Measure(F.max("msg_ts"), F.max),
    }
    return _start_window_aggregation(
        _filter_with_ticker(ticks), _ACTIVE_SPANS, measures, output, trigger
    )


def read_sessions(spark: SparkSession, output: str) -> DataFrame:
    """Return each ticker's sessions, split on inactivity gaps of more than a minute. Open sessions are included."""
    window = Window.partitionBy("ticker").orderBy("minute")
    gap_micros = micros_between(lag("last_ts").over(window), "first_ts")
    return (
        with_run_no(
            _ACTIVE_SPANS.at(spark, output).read(),
            window,
            gap_micros > SESSION_GAP_SECONDS * MICROS_PER_SECOND,
        )
        .groupBy("ticker", "run_no")
        .agg(
            F.min("first_ts").alias("session_start"),
            F.max("last_ts").alias("last_tick_ts"),
            F.sum("tick_count").alias("tick_count"),
        )
        .drop("run_no")
    )


def _filter_with_ticker(ticks: DataFrame, *extra_columns: str) -> DataFrame:
    return ticks.filter(col("ticker").isNotNull()).select(
        "tick_id", "msg_ts", "ticker", *extra_columns
    )


def _filter_valid_prices(ticks: DataFrame) -> DataFrame:
    return _filter_with_ticker(ticks, "close_price").filter(is_positive("close_price"))


def _min_max_price_measures() -> dict[str, _Measure]:
    return {
        "min_price": _Measure(F.min("close_price"), F.min),
        "max_price": _Measure(F.max("close_price"), F.max),
    }


def _weighted_mean(name: str) -> Column:
    return F.sum(col(name) * col("tick_count")) / F.sum("tick_count")


def _minute_start() -> Column:
    return timestamp_seconds(col("minute") * 60).alias("minute_start")


def _start_window_aggregation(
    ticks: DataFrame,
    spec: TableSpec,
    measures: dict[str, _Measure],
    output: str,
    trigger: Trigger,
) -> StreamingQuery:
    table = spec.at(ticks.sparkSession, output)

    def upsert_batch(new_ticks: DataFrame, is_affected: Column, batch_no: int) -> None:
        table.commit(
            _merge_window_aggregates(table, measures, new_ticks, is_affected), batch_no
        )

    return start_deduplicated_stream(ticks, upsert_batch, output, trigger)


def _merge_window_aggregates(
    table: StoredTable,
    measures: dict[str, _Measure],
    new_ticks: DataFrame,
    is_affected: Column,
) -> DataFrame:
    """Aggregate new ticks per window, merge them with any stored aggregates, and return only the updated windows."""
    measures = {"tick_count": _Measure(F.count("*"), F.sum), **measures}
    partials = new_ticks.groupBy(*table.keys).agg(
        *[measure.of_ticks.alias(name) for name, measure in measures.items()]
    )
    combined = partials.withColumn("is_new", lit(True)).unionByName(
        table.read().filter(is_affected), allowMissingColumns=True
    )
    merge_exprs = [
        measure.merged(name).alias(name) for name, measure in measures.items()
    ]
    return (
        combined.groupBy(*table.keys)
        .agg(F.max("is_new").alias("is_new"), *merge_exprs)
        .filter("is_new")
    )


def _replay(
    spark: SparkSession, data_dir: str, start_job: Callable[..., StreamingQuery]
) -> str:
    """Stream the stored ticks through a job, and return its output folder."""
    output = create_scratch_folder(spark, "live-metrics").path
    start_job(
        stream_table(spark, data_dir, LIVE_TICKS), output, AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return output


@query
def stream_tick_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of ticks per second."""
    return read_tick_rate(spark, _replay(spark, data_dir, start_tick_rate))


@query
def stream_most_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most active tickers per minute."""
    return read_most_active(spark, _replay(spark, data_dir, start_most_active))


@query
def stream_minute_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-minute candles of each ticker's live price."""
    return read_minute_candles(spark, _replay(spark, data_dir, start_minute_candles))


@query
def stream_sliding_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's live price volatility over five-minute windows that slide by one minute."""
    return read_sliding_volatility(
        spark, _replay(spark, data_dir, start_sliding_volatility)
    )


@query
def stream_ticker_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's live activity as sessions separated by inactivity gaps."""
    return read_sessions(spark, _replay(spark, data_dir, start_sessions))
