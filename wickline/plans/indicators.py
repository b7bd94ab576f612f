"""Trend and risk indicators computed from each ticker's daily bars."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    avg,
    coalesce,
    col,
    count,
    dayofyear,
    exp,
    lit,
    log,
    posexplode,
    row_number,
    size,
    stddev_samp,
    struct,
    try_divide,
    when,
    year,
)

from wickline.catalog import query
from wickline.defaults import TRADING_DAYS_PER_YEAR
from wickline.functions.statistics import fit_linear_regression
from wickline.operators.bars import (
    BAR_KEY,
    adjusted_bars,
    ticker_window,
    close_bars,
    daily_returns,
    collect_in_day_order,
    previous,
)
from wickline.operators.runs import cumulative_window
from wickline.operators.smoothing import ExponentialSmoother
from wickline.sources.tables import DAILY_PRICES

# The fast average must exceed the slow one by this margin, or floating-point noise triggers crossovers on flat prices.
CROSSOVER_MARGIN = 1e-7


def find_crossovers(prices: DataFrame, fast: int = 20, slow: int = 50) -> DataFrame:
    """Find bars where the `fast`-bar moving average of the close crosses the `slow`-bar average, 'up' or 'down'."""

    def sma(period: int) -> Column:
        return avg("close_price").over(ticker_window().rowsBetween(1 - period, 0))

    direction = when(
        col("fast_mean") - col("slow_mean") > CROSSOVER_MARGIN, "up"
    ).otherwise("down")
    return (
        close_bars(prices)
        .withColumns(
            {
                "fast_mean": sma(fast),
                "slow_mean": sma(slow),
                "bar_no": row_number().over(ticker_window()),
            }
        )
        .withColumns({"direction": direction, "was": previous(direction)})
        .filter((col("bar_no") > slow) & (col("direction") != col("was")))
        .select(*BAR_KEY, "fast_mean", "slow_mean", "direction")
    )


def track_volatility(prices: DataFrame, window_size: int = 20) -> DataFrame:
    """Compute the annualised rolling standard deviation of daily returns per ticker, for full windows only."""
    stddev = stddev_samp("daily_return").over(
        ticker_window().rowsBetween(1 - window_size, 0)
    )
    return (
        daily_returns(prices)
        .withColumns(
            {
                "volatility": stddev * math.sqrt(TRADING_DAYS_PER_YEAR),
                "seen": row_number().over(ticker_window()),
            }
        )
        .filter(col("seen") >= window_size)
        .select(*BAR_KEY, "daily_return", "volatility")
    )


def find_worst_drawdowns(prices: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown with its peak, trough and recovery dates."""
    day = col("trade_date")
    close = col("adj_close")
    unbounded_window = ticker_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bars = (
        adjusted_bars(prices)
        .withColumn("peak", F.max(close).over(cumulative_window(ticker_window())))
        .withColumn(
            "trough",
            F.min(struct((close / col("peak")).alias("ratio"), day, "peak")).over(
                unbounded_window
            ),
        )
    )
    ratio = col("trough.ratio")
    trough_day = when(ratio < 1, col("trough.trade_date"))
    at_peak = close >= col("trough.peak")
    return bars.groupBy("ticker").agg(
        ((1 - F.min(ratio)) * 100).alias("drawdown_pct"),
        F.min(when(at_peak & (day < trough_day), day)).alias("peak_date"),
        F.min(trough_day).alias("trough_date"),
        F.min(when(at_peak & (day > trough_day), day)).alias("recovery_date"),
    )


def fit_yearly_trends(prices: DataFrame, min_bars: int = 20) -> DataFrame:
    """Fit a log-linear trend to adj_close per ticker and year: slope per calendar day, 1 January level, R-squared."""
    regression = fit_linear_regression(log("adj_close"), dayofyear("trade_date") - 1)
    return (
        adjusted_bars(prices)
        .groupBy("ticker", year("trade_date").alias("trade_year"))
        .agg(
            count("*").alias("bar_count"),
            regression.slope.alias("daily_slope"),
            exp(regression.intercept).alias("start_level"),
            regression.r_squared.alias("r_squared"),
        )
        .filter(col("bar_count") >= min_bars)
    )


def mark_swings(
    prices: DataFrame, fall_ratio: float = 0.8, rise_ratio: float = 1.2
) -> DataFrame:
    """Detect each ticker's alternating peaks and troughs, starting with a peak.

    A peak is confirmed when the price falls to `fall_ratio` times the peak, and a trough when it rises to `rise_ratio`
    times the trough. Each step depends on the previous state, so each ticker's bars are folded in date order.
    """

    def update_state(state: Column, bar: Column) -> Column:
        extreme = coalesce(state["extreme"], bar)
        swings = state["swings"]
        price = bar["adj_close"]
        level = extreme["adj_close"]
        is_rising = size(swings) % 2 == 0
        is_reversal = when(is_rising, price <= fall_ratio * level).otherwise(
            price >= rise_ratio * level
        )
        is_new_extreme = when(is_rising, price > level).otherwise(price < level)
        confirmed_swing = struct(
            extreme.alias("extreme"), bar["trade_date"].alias("confirmed_date")
        )
        return struct(
            when(is_reversal | is_new_extreme, bar).otherwise(extreme).alias("extreme"),
            when(is_reversal, array_append(swings, confirmed_swing))
            .otherwise(swings)
            .alias("swings"),
        )

    bar_type = "struct<trade_date date, adj_close double>"
    initial_state = struct(
        lit(None).cast(bar_type).alias("extreme"),
        array()
        .cast(f"array<struct<extreme {bar_type}, confirmed_date date>>")
        .alias("swings"),
    )
    return (
        adjusted_bars(prices)
        .groupBy("ticker")
        .agg(collect_in_day_order("adj_close").alias("bars"))
        .select(
            "ticker",
            posexplode(aggregate("bars", initial_state, update_state)["swings"]).alias(
                "position", "swing"
            ),
        )
        .select(
            "ticker",
            (col("position") + 1).alias("swing_no"),
            when(col("position") % 2 == 0, "peak").otherwise("trough").alias("kind"),
            col("swing.extreme.trade_date").alias("swing_date"),
            "swing.extreme.adj_close",
            "swing.confirmed_date",
        )
    )


def smooth_momentum(
    prices: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9, rsi: int = 14
) -> DataFrame:
    """Compute MACD and RSI for every bar. All periods are measured in bars.

    Exponential smoothing is recursive, so a window frame cannot express it. Sorted bars are processed with mapInArrow.
    """

    def compute_indicators(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fast_smoother, slow_smoother, signal_smoother = (
            ExponentialSmoother(2 / (period + 1)) for period in (fast, slow, signal)
        )
        gain_smoother = ExponentialSmoother(1 / rsi)
        loss_smoother = ExponentialSmoother(1 / rsi)
        for batch in batches:
            closes, moves, bar_no = (
                batch[name].to_numpy() for name in ("close_price", "move", "bar_no")
            )
            ema_fast = fast_smoother(closes, bar_no == 1)
            ema_slow = slow_smoother(closes, bar_no == 1)
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in BAR_KEY},
                    "ema_fast": ema_fast,
                    "ema_slow": ema_slow,
                    "macd": ema_fast - ema_slow,
                    "macd_signal": signal_smoother(ema_fast - ema_slow, bar_no == 1),
                    "gains": gain_smoother(np.maximum(moves, 0), bar_no <= 2),
                    "losses": loss_smoother(np.maximum(-moves, 0), bar_no <= 2),
                }
            )

    price_change = coalesce(col("close_price") - previous("close_price"), lit(0.0))
    metric_cols = ("ema_fast", "ema_slow", "macd", "macd_signal", "gains", "losses")
    return (
        close_bars(prices)
        .withColumns(
            {"bar_no": row_number().over(ticker_window()), "move": price_change}
        )
        .sortWithinPartitions(*BAR_KEY)
        .mapInArrow(
            compute_indicators,
            "ticker string, trade_date date, "
            + ", ".join(f"{name} double" for name in metric_cols),
        )
        .withColumn("rsi", try_divide(100 * col("gains"), col("gains") + col("losses")))
        .drop("gains", "losses")
    )


@query
def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trend changes where the 20-bar moving average of the close crosses the 50-bar average."""
    return find_crossovers(DAILY_PRICES.read(spark, data_dir))


@query
def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's rolling volatility over its last 20 daily returns."""
    return track_volatility(DAILY_PRICES.read(spark, data_dir))


@query
def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's maximum drawdown and recovery date."""
    return find_worst_drawdowns(DAILY_PRICES.read(spark, data_dir))


@query
def price_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the growth trend and goodness of fit per ticker and year."""
    return fit_yearly_trends(DAILY_PRICES.read(spark, data_dir))


@query
def trend_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peaks and troughs where each ticker's price reversed by at least 20%."""
    return mark_swings(DAILY_PRICES.read(spark, data_dir))


@query
def smoothed_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MACD and RSI over each ticker's full history."""
    return smooth_momentum(DAILY_PRICES.read(spark, data_dir))
