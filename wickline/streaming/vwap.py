"""Daily turnover and volume-weighted average price (VWAP) per ticker, computed from cumulative tick volumes.

Cumulative volume identifies a trade within a day across feed replays, so replays overwrite rather than double count.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct
from pyspark.sql.streaming import StreamingQuery

from wickline.catalog import query
from wickline.operators.bars import BAR_KEY, ticks_to_candles
from wickline.operators.latest import latest_per_key
from wickline.operators.ordering import filter_with_previous
from wickline.operators.pruning import collect_distinct_days, on_days
from wickline.sources.replay import stream_table
from wickline.sources.tables import LIVE_TICKS
from wickline.storage.scratch import create_scratch_folder
from wickline.storage.table import TableSpec
from wickline.streaming.runner import (
    REFRESH_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    cached,
    start_foreach_batch,
)

_TRADES = TableSpec(
    "ticker string, trade_date date, volume bigint, tick_id bigint, close_price double",
    keys=(*BAR_KEY, "volume"),
    order=("tick_id",),
    sort_by=("trade_date",),
)
_TURNOVER = TableSpec(
    "ticker string, trade_date date, trade_count bigint, traded_volume bigint, turnover double",
    keys=BAR_KEY,
)


def compute_daily_turnover(trades: DataFrame) -> DataFrame:
    """Sum volume delta times price per ticker and day. Days with many trades are split into slices to limit skew."""
    with_previous = filter_with_previous(
        trades.withColumn("bar", struct(*BAR_KEY)), "bar", "volume", lit(True)
    )
    volume_delta = col("volume") - coalesce("previous.volume", lit(0))
    return with_previous.groupBy(*BAR_KEY).agg(
        count("*").alias("trade_count"),
        F.max("volume").alias("traded_volume"),
        F.sum(volume_delta * col("close_price")).alias("turnover"),
    )


def start_vwap(
    ticks: DataFrame, output: str, trigger: Trigger = REFRESH_TRIGGER
) -> StreamingQuery:
    """Maintain daily turnover from ticks with a positive volume and a positive price within their low-high range."""
    trades_table = _TRADES.at(ticks.sparkSession, f"{output}/trades")
    turnover_table = _TURNOVER.at(ticks.sparkSession, output)
    price = col("close_price")
    is_valid = (
        (col("volume") > 0)
        & (price > 0)
        & price.between(col("low_price"), col("high_price"))
    )

    def upsert_batch(batch: DataFrame, batch_no: int) -> None:
        with cached(latest_per_key(batch, _TRADES.keys, _TRADES.order)) as new_trades:
            trades_table.commit(new_trades, batch_no)
            stored = trades_table.read().filter(
                on_days("trade_date", collect_distinct_days(new_trades, "trade_date"))
            )
            affected_trades = stored.join(
                new_trades.select(*BAR_KEY).distinct(), list(BAR_KEY), "left_semi"
            )
            turnover_table.commit(compute_daily_turnover(affected_trades), batch_no)

    valid_ticks = (
        ticks_to_candles(ticks)
        .filter(is_valid)
        .select(*_TRADES.keys, "tick_id", "close_price")
    )
    return start_foreach_batch(valid_ticks, upsert_batch, output, trigger)


def read_vwap(spark: SparkSession, output: str) -> DataFrame:
    """Return the trade count, traded volume, turnover and VWAP per ticker and day."""
    return (
        _TURNOVER.at(spark, output)
        .read()
        .withColumn("vwap", col("turnover") / col("traded_volume"))
    )


@query
def stream_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's daily turnover and volume-weighted average price, without double counting feed replays."""
    output = create_scratch_folder(spark, "vwap").path
    start_vwap(
        stream_table(spark, data_dir, LIVE_TICKS), output, AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return read_vwap(spark, output)
