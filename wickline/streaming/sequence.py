"""Jobs that compare a tick with earlier ones. Each ticker's ticks should arrive in order, as from a keyed topic."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by
from pyspark.sql.streaming import StreamingQuery

from wickline.catalog import query
from wickline.defaults import SPIKE_PERCENT
from wickline.functions.candles import (
    CANDLE_COLUMNS,
    finite_candle_columns,
    classify_move,
)
from wickline.functions.dates import iso_date
from wickline.functions.numbers import is_positive, percent_change
from wickline.operators.latest import latest_per_key
from wickline.operators.ordering import filter_with_previous
from wickline.operators.pruning import collect_distinct_days, on_days
from wickline.operators.skew import salted_lookup
from wickline.sources.replay import replay_in_order
from wickline.sources.tables import CANDLE_FIELDS, LIVE_TICKS
from wickline.storage.scratch import create_scratch_folder
from wickline.storage.table import TableSpec
from wickline.streaming.new_ticks import start_deduplicated_stream
from wickline.streaming.runner import (
    REFRESH_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    cached,
    start_foreach_batch,
)

_ALERTS = TableSpec(
    "tick_id bigint, ticker string, msg_ts timestamp_ltz, prev_tick_id bigint, prev_close double, "
    "close_price double, pct_change double, kind string"
)
_OUT_OF_ORDER = TableSpec(
    "tick_id bigint, ticker string, msg_ts timestamp_ltz, close_price double, came_after bigint"
)
_LAST_TICKS = TableSpec(
    "ticker string, tick_id bigint, msg_ts timestamp_ltz, day date, close_price double",
    keys=("ticker",),
    order=("tick_id",),
)

_CONTENT = ("ticker", "trade_date", *CANDLE_COLUMNS)
_FIRST_OCCURRENCES = TableSpec(
    f"tick_id bigint, msg_ts timestamp_ltz, ticker string, trade_date string, {CANDLE_FIELDS}, day date",
    sort_by=("day",),
)


def find_tick_spikes(
    ticks: DataFrame, last_ticks: DataFrame, percent: float
) -> DataFrame:
    """Return spike alerts for deduplicated new ticks, given each ticker's last processed tick.

    A tick dated before its predecessor indicates a feed restart rather than a price move, so it raises no alert.
    """
    change = percent_change("previous.close_price", "close_price")
    is_spike = (col("day") >= col("previous.day")) & (F.abs(change) >= percent)
    return filter_with_previous(
        ticks.select(last_ticks.columns).union(last_ticks),
        "ticker",
        "tick_id",
        is_spike,
    ).select(
        "tick_id",
        "ticker",
        "msg_ts",
        col("previous.tick_id").alias("prev_tick_id"),
        col("previous.close_price").alias("prev_close"),
        "close_price",
        change.alias("pct_change"),
        classify_move(change).alias("kind"),
    )


def start_spike_alerts(
    ticks: DataFrame,
    output: str,
    trigger: Trigger = REFRESH_TRIGGER,
    percent: float = SPIKE_PERCENT,
) -> StreamingQuery:
    """Append an alert for every tick priced at least `percent` above or below its ticker's previous tick.

    Each ticker's last tick is stored in a table, as per-key state would send all ticks of a hot ticker to one task.
    Alerts cannot be retracted, so a tick that arrives after a later one of its ticker is reported as out of order.
    """
    alerts_table = _ALERTS.at(ticks.sparkSession, f"{output}/alerts")
    out_of_order_table = _OUT_OF_ORDER.at(ticks.sparkSession, f"{output}/out-of-order")
    last_ticks_table = _LAST_TICKS.at(ticks.sparkSession, f"{output}/last-ticks")
    valid_ticks = ticks.select(
        "ticker",
        "tick_id",
        "msg_ts",
        iso_date("trade_date").alias("day"),
        "close_price",
    ).filter(
        col("ticker").isNotNull() & col("day").isNotNull() & is_positive("close_price")
    )

    def write_alerts(new_ticks: DataFrame, is_affected: Column, batch_no: int) -> None:
        last_ticks = last_ticks_table.read()
        last_tick_ids = last_ticks.select("ticker", col("tick_id").alias("came_after"))
        is_late = coalesce(col("tick_id") < col("came_after"), lit(False))
        # Update the last ticks at the end so that a retried batch compares against the same baseline.
        with cached(
            salted_lookup(new_ticks, last_tick_ids, "ticker", spread_by="tick_id")
        ) as enriched_ticks:
            out_of_order_table.commit(enriched_ticks.filter(is_late), batch_no)
            alerts_table.commit(
                find_tick_spikes(enriched_ticks.filter(~is_late), last_ticks, percent),
                batch_no,
            )
        last_ticks_table.commit(
            latest_per_key(new_ticks, ["ticker"], ["tick_id"]), batch_no
        )

    return start_deduplicated_stream(valid_ticks, write_alerts, output, trigger)


def read_out_of_order_ticks(spark: SparkSession, output: str) -> DataFrame:
    """Return the late ticks skipped by spike detection. `came_after` is the id of the later tick already processed."""
    return _OUT_OF_ORDER.at(spark, f"{output}/out-of-order").read()


def read_spike_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Return the spike alerts raised so far."""
    return _ALERTS.at(spark, f"{output}/alerts").read()


def start_replay_filter(
    ticks: DataFrame, output: str, trigger: Trigger = REFRESH_TRIGGER
) -> StreamingQuery:
    """Deduplicate ticks by content, appending only the first occurrence of each.

    Duplicates can arrive arbitrarily late, so streaming state could never be evicted. Instead, each micro-batch is
    anti-joined against the output table, pruned to the trade dates in that batch.
    """
    output_table = _FIRST_OCCURRENCES.at(ticks.sparkSession, output)
    valid_ticks = ticks.filter(
        col("ticker").isNotNull() & col("trade_date").isNotNull()
    ).select(
        "tick_id",
        "msg_ts",
        "ticker",
        "trade_date",
        *finite_candle_columns(),
        iso_date("trade_date").alias("day"),
    )

    def append_new_ticks(batch: DataFrame, batch_no: int) -> None:
        deduplicated = batch.groupBy(*_CONTENT, "day").agg(
            F.min("tick_id").alias("tick_id"),
            min_by("msg_ts", "tick_id").alias("msg_ts"),
        )
        stored = output_table.read().filter(
            on_days("day", collect_distinct_days(batch, "day"))
        )
        same_content = [
            deduplicated[name].eqNullSafe(stored[name]) for name in _CONTENT
        ]
        output_table.commit(
            deduplicated.join(stored, same_content, "left_anti"), batch_no
        )

    return start_foreach_batch(valid_ticks, append_new_ticks, output, trigger)


def read_first_occurrences(spark: SparkSession, output: str) -> DataFrame:
    """Return the deduplicated ticks, each with the id and timestamp of its first occurrence."""
    return _FIRST_OCCURRENCES.at(spark, output).read().drop("day")


@query
def stream_price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for live prices that moved ten percent or more from the ticker's previous tick."""
    output = create_scratch_folder(spark, "spike-alerts").path
    for ticks in replay_in_order(spark, data_dir, LIVE_TICKS, "tick_id"):
        start_spike_alerts(ticks, output, AVAILABLE_NOW_TRIGGER).awaitTermination()
    return read_spike_alerts(spark, output)


@query
def stream_dedup_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated ticks from a feed that replays its data indefinitely."""
    output = create_scratch_folder(spark, "first-occurrences").path
    for ticks in replay_in_order(spark, data_dir, LIVE_TICKS, "tick_id"):
        start_replay_filter(ticks, output, AVAILABLE_NOW_TRIGGER).awaitTermination()
    return read_first_occurrences(spark, output)
