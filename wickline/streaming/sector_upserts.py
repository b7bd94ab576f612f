"""Incrementally maintain daily sector aggregates from a stream of price rows or ticks.

A newer version of a ticker's daily bar fully replaces the older one and may change its sector. The current bars are
therefore stored too, and each micro-batch recomputes only the sector-days that its bars enter or leave.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from wickline.catalog import query
from wickline.operators.bars import BAR_KEY, with_trade_date, ticks_to_candles
from wickline.operators.latest import latest_per_key
from wickline.operators.pruning import collect_distinct_days, on_days, filter_by_keys
from wickline.plans.directory import get_current_listings
from wickline.plans.sectors import sector_day_measures
from wickline.sources.replay import stream_table
from wickline.sources.tables import DAILY_PRICES, LIVE_TICKS
from wickline.storage.scratch import materialize, create_scratch_folder
from wickline.storage.table import TableSpec
from wickline.streaming.runner import (
    REFRESH_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    cached,
    start_foreach_batch,
)

_CURRENT_BARS = TableSpec(
    "ticker string, trade_date date, version bigint, sector string, close_price double, volume bigint",
    keys=BAR_KEY,
    order=("version",),
    sort_by=("trade_date",),
)
_SECTOR_DAYS = TableSpec(
    "trade_date date, sector string, ticker_count bigint, avg_close_price double, total_volume bigint",
    keys=("trade_date", "sector"),
)


def start_sector_upsert(
    prices: DataFrame, output: str, trigger: Trigger = REFRESH_TRIGGER
) -> StreamingQuery:
    """Upsert daily sector aggregates as price rows and their corrections arrive, in any order."""
    updates = with_trade_date(prices).select(
        *BAR_KEY, col("row_id").alias("version"), "sector", "close_price", "volume"
    )
    return _start_sector_day_upserts(updates, lambda bars: bars, output, trigger)


def start_live_sectors(
    ticks: DataFrame, prices: DataFrame, output: str, trigger: Trigger = REFRESH_TRIGGER
) -> StreamingQuery:
    """Upsert daily sector aggregates from ticks. Ticks have no sector, so use each ticker's latest from `prices`."""
    sectors = materialize(
        get_current_listings(prices).select("ticker", "sector"), "ticker-sectors"
    )
    updates = ticks_to_candles(ticks).select(
        *BAR_KEY, col("tick_id").alias("version"), "close_price", "volume"
    )
    return _start_sector_day_upserts(
        updates, lambda bars: bars.join(sectors, "ticker", "left"), output, trigger
    )


def read_streamed_sector_days(spark: SparkSession, output: str) -> DataFrame:
    """Return the ticker count, average close price and total volume per day and sector."""
    return _SECTOR_DAYS.at(spark, f"{output}/sector-days").read()


def _start_sector_day_upserts(
    updates: DataFrame,
    with_sector: Callable[[DataFrame], DataFrame],
    output: str,
    trigger: Trigger,
) -> StreamingQuery:
    bars_table = _CURRENT_BARS.at(updates.sparkSession, f"{output}/bars")
    sector_table = _SECTOR_DAYS.at(updates.sparkSession, f"{output}/sector-days")

    def upsert_batch(batch: DataFrame, batch_no: int) -> None:
        with cached(
            with_sector(latest_per_key(batch, BAR_KEY, ["version"]))
        ) as new_bars:
            stored = bars_table.read().filter(
                on_days("trade_date", collect_distinct_days(new_bars, "trade_date"))
            )
            # Commit the bars last so that their previous sectors are still available if the batch is retried.
            with cached(
                new_bars.unionByName(stored.join(new_bars, list(BAR_KEY), "left_semi"))
            ) as candidates:
                sector_table.commit(
                    _recompute_sector_days(stored, candidates),
                    batch_no,
                    removed=col("ticker_count") == 0,
                )
            bars_table.commit(new_bars, batch_no)

    return start_foreach_batch(updates, upsert_batch, output, trigger)


def _recompute_sector_days(stored: DataFrame, candidates: DataFrame) -> DataFrame:
    """Recompute the sector-days in `candidates` (new bars and their stored versions) using each bar's latest version."""
    affected_keys = candidates.select(*_SECTOR_DAYS.keys).distinct()
    unchanged = filter_by_keys(
        stored, affected_keys, _SECTOR_DAYS.keys, "left_semi"
    ).join(candidates, list(BAR_KEY), "left_anti")
    # Add a null-ticker row per affected key so that a sector-day with no remaining bars gets a count of zero.
    return (
        unchanged.unionByName(latest_per_key(candidates, BAR_KEY, ["version"]))
        .unionByName(affected_keys, allowMissingColumns=True)
        .groupBy(*_SECTOR_DAYS.keys)
        .agg(count("ticker").alias("ticker_count"), *sector_day_measures())
    )


@query
def stream_sector_daily_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sector aggregates, updated incrementally as price rows and corrections arrive."""
    output = create_scratch_folder(spark, "sector-upsert").path
    start_sector_upsert(
        stream_table(spark, data_dir, DAILY_PRICES), output, AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return read_streamed_sector_days(spark, output).withColumnRenamed(
        "trade_date", "date_only"
    )


@query
def stream_live_sector_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sector aggregates of live ticks, looking up each ticker's sector in the price history."""
    output = create_scratch_folder(spark, "live-sectors").path
    ticks = stream_table(spark, data_dir, LIVE_TICKS)
    prices = DAILY_PRICES.read(spark, data_dir)
    start_live_sectors(ticks, prices, output, AVAILABLE_NOW_TRIGGER).awaitTermination()
    return read_streamed_sector_days(spark, output)
