"""Append closed trading days from the live feed to the price history so that batch analyses include them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, year

from wickline.catalog import query
from wickline.functions.candles import any_price_matches, is_inconsistent_candle
from wickline.functions.columns import is_unnamed
from wickline.functions.dates import utc_day, utc_midnight
from wickline.operators.bars import BAR_KEY, with_trade_date, ticks_to_candles
from wickline.operators.latest import latest_per_key
from wickline.operators.ordering import numbered, filter_with_previous
from wickline.plans.directory import get_current_listings
from wickline.sources.tables import DAILY_PRICES, LIVE_TICKS, read_parquet
from wickline.storage.files import Files
from wickline.storage.scratch import create_scratch_folder


def get_closing_ticks(ticks: DataFrame) -> DataFrame:
    """Return the closing tick for each ticker and day, if it is a valid candle.

    A tick is a candidate only if the next tick for that ticker has a later date. The feed replays and can be
    interrupted, so a day may have several candidates; the highest cumulative volume wins, then the latest tick.
    """
    is_valid = (
        ~is_unnamed("ticker")
        & ~any_price_matches(lambda price: price <= 0)
        & ~is_inconsistent_candle()
        & (col("volume") >= 0)
    )
    is_later_day = col("trade_date") > col("previous.trade_date")
    candidates = filter_with_previous(
        ticks_to_candles(ticks).distinct(), "ticker", "tick_id", is_later_day
    ).select("ticker", "previous.*")
    return (
        latest_per_key(candidates, BAR_KEY, ["volume", "tick_id"])
        .filter(is_valid)
        .drop("tick_id")
    )


def find_missing_price_rows(ticks: DataFrame, prices: DataFrame) -> DataFrame:
    """Return history rows for closed days missing from `prices`, with row_id continuing from its maximum.

    Ticks have no company name, sector or industry, so the last known values are used. Prices are not yet adjusted.
    """
    missing_bars = get_closing_ticks(ticks).join(
        with_trade_date(prices).select(*BAR_KEY).distinct(), list(BAR_KEY), "left_anti"
    )
    enriched_bars = missing_bars.join(get_current_listings(prices), "ticker", "left")
    max_row_id = coalesce(prices.agg(F.max("row_id")).scalar(), lit(0))
    derived_columns = {
        "row_id": max_row_id + col("position"),
        "trade_ts": utc_midnight("trade_date"),
        "adj_close": col("close_price"),
    }
    return (
        numbered(enriched_bars, ["trade_date", "ticker"], "position")
        .withColumns(derived_columns)
        .select(*prices.columns)
    )


def append_closed_days(
    ticks: DataFrame, table_path: str, older_prices: DataFrame | None = None
) -> None:
    """Append the closed days missing from both the Parquet history and `older_prices`. Reruns are idempotent.

    A new table is partitioned by year. An existing one keeps its layout, since Spark skips data in a mixed layout.
    """
    spark = ticks.sparkSession
    prices = read_parquet(spark, table_path, DAILY_PRICES.schema)
    new_rows = find_missing_price_rows(
        ticks, prices if older_prices is None else prices.unionByName(older_prices)
    )
    entries = {
        name.partition("=")[0]
        for name in Files(spark).names(table_path)
        if not name.startswith(("_", "."))
    }
    if entries <= {"trade_year"}:
        new_rows.withColumn("trade_year", year(utc_day("trade_ts"))).write.parquet(
            table_path, "append", "trade_year"
        )
    elif all(name.endswith(".parquet") for name in entries):
        new_rows.write.parquet(table_path, "append")
    else:
        raise ValueError(
            f"{table_path} is neither a flat folder of Parquet files nor split by trade_year"
        )


@query
def hand_over_closed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new history rows for closed trading days that exist only in the live feed."""
    path = create_scratch_folder(spark, "handover").path
    append_closed_days(
        LIVE_TICKS.read(spark, data_dir), path, DAILY_PRICES.read(spark, data_dir)
    )
    return read_parquet(spark, path, DAILY_PRICES.schema)
