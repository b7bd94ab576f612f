"""Serving tables that the dashboard reads at every refresh.

Upserts keep the tick with the highest id per key, so duplicates and arrival order do not affect the result and
the tables are the only state.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, lit
from pyspark.sql.streaming import StreamingQuery

from wickline.catalog import query
from wickline.defaults import LIVE_START_DATE
from wickline.functions.dates import MICROS_PER_SECOND, micros_between
from wickline.functions.numbers import finite, is_positive, percent_change
from wickline.operators.bars import BAR_KEY, build_history_candles, ticks_to_candles
from wickline.operators.latest import latest_per_key
from wickline.operators.ordering import numbered
from wickline.sources.replay import stream_table
from wickline.sources.tables import CANDLE_FIELDS, DAILY_PRICES, LIVE_TICKS
from wickline.storage.scratch import create_scratch_folder
from wickline.storage.table import StoredTable, TableSpec
from wickline.streaming.runner import (
    REFRESH_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    start_foreach_batch,
)

# Historical rows have a null tick_id, so any tick replaces them.
SERVED_SERIES = TableSpec(
    f"ticker string, trade_date date, {CANDLE_FIELDS}, tick_id bigint",
    keys=BAR_KEY,
    order=("tick_id",),
    sort_by=BAR_KEY,
)
LATEST_QUOTES = TableSpec(
    "ticker string, tick_id bigint, msg_ts timestamp_ltz, trade_date string, close_price double, pct_change double",
    keys=("ticker",),
    order=("tick_id",),
)


def start_series_refresh(
    ticks: DataFrame,
    prices: DataFrame,
    output: str,
    trigger: Trigger = REFRESH_TRIGGER,
    cutoff: date = LIVE_START_DATE,
) -> StreamingQuery:
    """Backfill history before `cutoff` on the first run, then upsert live ticks of any date at every refresh."""
    series_table = SERVED_SERIES.at(ticks.sparkSession, output)
    history = latest_per_key(build_history_candles(prices, cutoff), BAR_KEY, ["row_id"])
    series_table.commit(history.withColumn("tick_id", lit(None)), 0)
    return _start_latest_upserts(
        ticks_to_candles(ticks), BAR_KEY, series_table, output, trigger
    )


def read_series(spark: SparkSession, output: str) -> DataFrame:
    """Return one candle per ticker and day, as of the last complete refresh."""
    return SERVED_SERIES.at(spark, output).read()


def start_quote_board(
    ticks: DataFrame, output: str, trigger: Trigger = REFRESH_TRIGGER
) -> StreamingQuery:
    """Upsert each ticker's latest valid price and its percent change since that day's open."""
    quotes = ticks.filter(
        col("ticker").isNotNull() & is_positive("close_price")
    ).select(
        "ticker",
        "tick_id",
        "msg_ts",
        "trade_date",
        "close_price",
        percent_change(finite("open_price"), "close_price").alias("pct_change"),
    )
    return _start_latest_upserts(
        quotes,
        ("ticker",),
        LATEST_QUOTES.at(ticks.sparkSession, output),
        output,
        trigger,
    )


def read_quote_board(
    spark: SparkSession, output: str, stale_seconds: int = 60
) -> DataFrame:
    """Return all tickers ranked by gain, flagging quotes more than `stale_seconds` older than the newest as stale."""
    board = numbered(
        LATEST_QUOTES.at(spark, output).read(),
        [desc_nulls_last("pct_change"), "ticker"],
        "place",
    )
    age_micros = micros_between("msg_ts", board.agg(F.max("msg_ts")).scalar())
    return board.withColumn("is_stale", age_micros > stale_seconds * MICROS_PER_SECOND)


def _start_latest_upserts(
    ticks: DataFrame,
    keys: tuple[str, ...],
    table: StoredTable,
    output: str,
    trigger: Trigger,
) -> StreamingQuery:
    def upsert_batch(batch: DataFrame, batch_no: int) -> None:
        table.commit(latest_per_key(batch, keys, ["tick_id"]), batch_no)

    return start_foreach_batch(ticks, upsert_batch, output, trigger)


@query
def stream_refresh_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price serving table after upserting all live ticks into the history."""
    output = create_scratch_folder(spark, "served-series").path
    ticks = stream_table(spark, data_dir, LIVE_TICKS)
    prices = DAILY_PRICES.read(spark, data_dir)
    start_series_refresh(
        ticks, prices, output, AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return read_series(spark, output)


@query
def stream_quote_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest price, ranked by gain, with stale quotes flagged."""
    output = create_scratch_folder(spark, "quote-board").path
    start_quote_board(
        stream_table(spark, data_dir, LIVE_TICKS), output, AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return read_quote_board(spark, output)
