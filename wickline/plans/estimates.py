"""Approximate aggregations using mergeable sketches, whose size is independent of the number of rows or tickers."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
    year,
)

from wickline.catalog import query
from wickline.functions.dates import period_start, utc_day
from wickline.functions.numbers import finite
from wickline.sources.tables import DAILY_PRICES, LIVE_TICKS
from wickline.storage.scratch import create_scratch_folder
from wickline.storage.table import TableSpec

# 2^14 registers take 16 KB at most and give a standard error of 0.8%.
HLL_LOG_REGISTERS = 14

# Sketches are mergeable, so any batch of ticks, even late or duplicate ones, can be appended as more rows for a minute.
ACTIVITY_SKETCHES = TableSpec(
    "minute_start timestamp_ltz, tickers binary, ticker_days binary"
)

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def sketch_activity(ticks: DataFrame) -> DataFrame:
    """Build per-minute HyperLogLog sketches of tickers and ticker-days."""
    # Hash the values first, because the sketch does not support composite keys and ignores empty strings.
    return (
        ticks.filter(col("ticker").isNotNull() & col("trade_date").isNotNull())
        .groupBy(period_start("msg_ts", 60).alias("minute_start"))
        .agg(
            hll_sketch_agg(xxhash64("ticker"), HLL_LOG_REGISTERS).alias("tickers"),
            hll_sketch_agg(xxhash64("ticker", "trade_date"), HLL_LOG_REGISTERS).alias(
                "ticker_days"
            ),
        )
    )


def estimate_activity(sketches: DataFrame) -> DataFrame:
    """Estimate distinct tickers and ticker-days at the 'minute', 'hour' and 'all' grains from per-minute sketches."""
    estimates = [
        hll_sketch_estimate(hll_union_agg("tickers")).alias("ticker_estimate"),
        hll_sketch_estimate(hll_union_agg("ticker_days")).alias("ticker_day_estimate"),
    ]
    period_starts = {
        "minute": col("minute_start"),
        "hour": period_start("minute_start", 3600),
    }
    periods = sketches.withColumns(period_starts).unpivot(
        ["tickers", "ticker_days"], list(period_starts), "grain", "period_start"
    )
    grand_total = sketches.agg(lit("all").alias("grain"), *estimates)
    return (
        periods.groupBy("grain", "period_start")
        .agg(*estimates)
        .unionByName(grand_total, allowMissingColumns=True)
    )


def estimate_heavy_tickers(ticks: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find hourly heavy hitters: every ticker with at least `min_share` of the rows, and none below half of that.

    A frequent-items sketch with m counters has an error of at most 3.5/m of the rows. It is sized to keep the error
    below a quarter of `min_share`, and the reporting threshold is three quarters of `min_share`.
    """
    top_k = math.ceil(2 / min_share)
    num_counters = math.ceil(16 / min_share)
    frequent_items = call_function(
        "approx_top_k", col("ticker"), lit(top_k), lit(num_counters)
    )
    return (
        ticks.filter(col("ticker").isNotNull())
        .groupBy(period_start("msg_ts", 3600).alias("hour_start"))
        .agg(count("*").alias("hour_rows"), frequent_items.alias("frequent"))
        .select(
            "hour_start",
            "hour_rows",
            inline("frequent").alias("ticker", "row_estimate"),
        )
        .filter(col("row_estimate") >= 0.75 * min_share * col("hour_rows"))
        .select("hour_start", "ticker", "hour_rows", "row_estimate")
    )


def estimate_quantiles(prices: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate QUANTILES to within `rank_error` per sector, year and measure ('close' or 'volume')."""
    measures = prices.filter(
        col("sector").isNotNull() & col("trade_ts").isNotNull()
    ).select(
        "sector",
        year(utc_day("trade_ts")).alias("trade_year"),
        finite("close_price").alias("close"),
        col("volume").cast("double"),
    )
    quantiles = percentile_approx(
        "value", list(QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        measures.unpivot(
            ["sector", "trade_year"], ["close", "volume"], "measure", "value"
        )
        .filter(col("value").isNotNull())
        .groupBy("sector", "trade_year", "measure")
        .agg(
            count("*").alias("value_count"),
            *[quantiles[i].alias(name) for i, name in enumerate(QUANTILES)]
        )
    )


@query
def approx_active_tickers(
    spark: SparkSession, data_dir: str, sketch_path: str | None = None
) -> DataFrame:
    """Return approximate distinct counts of tickers and ticker-days in the feed per minute, per hour and overall."""
    sketch_table = ACTIVITY_SKETCHES.at(
        spark, sketch_path or create_scratch_folder(spark, "activity-sketches").path
    )
    sketch_table.commit(sketch_activity(LIVE_TICKS.read(spark, data_dir)))
    return estimate_activity(sketch_table.read())


@query
def approx_heavy_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which tickers account for at least 1% of the feed in each hour."""
    return estimate_heavy_tickers(LIVE_TICKS.read(spark, data_dir))


@query
def approx_sector_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate price and volume quantiles per sector and year, showing dispersion that means do not."""
    return estimate_quantiles(DAILY_PRICES.read(spark, data_dir))
