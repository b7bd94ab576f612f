"""Signal detection on daily bars and ticks: spikes, crashes, volume surges, breakouts and candlestick patterns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    explode,
    get,
    greatest,
    least,
    lit,
    size,
    sort_array,
    struct,
    unix_date,
    unix_micros,
    when,
)

from wickline.catalog import query
from wickline.defaults import SPIKE_PERCENT
from wickline.functions.candles import (
    PRICE_COLUMNS,
    any_price_matches,
    is_inconsistent_candle,
    classify_move,
)
from wickline.functions.dates import MICROS_PER_SECOND
from wickline.functions.numbers import is_positive, percent_change
from wickline.operators.bars import (
    BAR_KEY,
    ticker_window,
    close_bars,
    daily_bars,
    previous,
    volume_bars,
)
from wickline.operators.nearby import max_measure, total, with_range_aggregates
from wickline.operators.partitions import repartition_by_keys
from wickline.sources.tables import DAILY_PRICES, LIVE_TICKS
from wickline.storage.scratch import materialize

# Price differences are subject to floating-point error; values within this tolerance are treated as equal.
PRICE_TOLERANCE = 1e-9


def find_spikes(prices: DataFrame, threshold_pct: float = SPIKE_PERCENT) -> DataFrame:
    """Find bars whose unadjusted close moved at least `threshold_pct` from the previous bar, including stock splits."""
    return (
        close_bars(prices)
        .withColumns(
            {"prev_date": previous("trade_date"), "prev_close": previous("close_price")}
        )
        .select(*BAR_KEY, "prev_date", "prev_close", "close_price")
        .withColumn("pct_change", percent_change("prev_close", "close_price"))
        .filter(F.abs("pct_change") >= threshold_pct)
        .withColumn("kind", classify_move("pct_change"))
    )


def find_flash_crashes(
    ticks: DataFrame, window_seconds: int = 30, max_ratio: float = 0.9
) -> DataFrame:
    """Find ticks priced at most `max_ratio` times the high of both the preceding and following `window_seconds`.

    Ticks are compared within their ticker and trade date. To minimize the shuffle, an initial aggregation filters out
    ticker-days whose price range is too narrow to qualify, which is nearly all of them.
    """
    price = col("close_price")
    range_aggs = F.min(price).alias("low"), F.max(price).alias("high")
    valid_ticks = ticks.filter(is_positive(price))
    volatile_days = (
        valid_ticks.groupBy(*BAR_KEY)
        .agg(*range_aggs)
        .filter(col("low") <= max_ratio * col("high"))
    )
    candidates = valid_ticks.join(
        materialize(volatile_days.select(*BAR_KEY), "wide-days"),
        list(BAR_KEY),
        "left_semi",
    )

    def is_crash_price(value: Column) -> Column:
        return (value <= max_ratio * col("high_before")) & (
            value <= max_ratio * col("high_after")
        )

    timestamp_stats = with_range_aggregates(
        candidates.groupBy(*BAR_KEY, "msg_ts").agg(*range_aggs),
        BAR_KEY,
        unix_micros("msg_ts"),
        window_seconds * MICROS_PER_SECOND,
        before={"high_before": max_measure("high")},
        after={"high_after": max_measure("high")},
    )
    return (
        candidates.join(
            timestamp_stats.filter(is_crash_price(col("low"))), [*BAR_KEY, "msg_ts"]
        )
        .filter(is_crash_price(price))
        .select("tick_id", "ticker", "msg_ts", price, "high_before", "high_after")
        .distinct()
        .withColumn("drop_pct", (1 - price / col("high_before")) * 100)
    )


def find_volume_surges(
    prices: DataFrame, lookback_bars: int = 20, min_ratio: float = 3.0
) -> DataFrame:
    """Find bars with at least `min_ratio` times the median volume of the preceding `lookback_bars` bars."""
    prior_volumes = sort_array(
        collect_list("volume").over(ticker_window().rowsBetween(-lookback_bars, -1))
    )
    median = (
        get("earlier", (lookback_bars - 1) // 2).cast("double")
        + get("earlier", lookback_bars // 2)
    ) / 2
    return (
        volume_bars(prices)
        .withColumn("earlier", prior_volumes)
        .select(
            *BAR_KEY,
            "volume",
            when(size("earlier") == lookback_bars, median).alias("usual_volume"),
        )
        .filter(col("volume") >= min_ratio * col("usual_volume"))
        .withColumn("surge_ratio", col("volume") / col("usual_volume"))
    )


def find_breakouts(prices: DataFrame, days: int = 364, min_bars: int = 60) -> DataFrame:
    """Find bars that close above or below every close in the prior `days`, given at least `min_bars` in that window."""
    close = col("close_price")
    levels = {
        "as_high": struct(close.alias("level"), "trade_date"),
        "as_low": struct((-close).alias("level"), "trade_date"),
    }
    # Partition by ticker first so the rows replicated for the lookback are never shuffled.
    bars = repartition_by_keys(
        close_bars(prices), ["ticker"], prices.count()
    ).withColumns({**levels, "one": lit(1)})
    lookback_aggs = {
        "top": max_measure("as_high"),
        "bottom": max_measure("as_low"),
        "bars": total("one"),
    }
    is_high = close > col("top.level")
    is_low = -close > col("bottom.level")
    prev_extreme = when(is_high, col("top")).otherwise(col("bottom"))
    return (
        with_range_aggregates(
            bars, ["ticker"], unix_date("trade_date"), days, before=lookback_aggs
        )
        .filter((col("bars") >= min_bars) & (is_high | is_low))
        .select(
            *BAR_KEY,
            when(is_high, "high").otherwise("low").alias("kind"),
            close,
            F.abs(prev_extreme["level"]).alias("previous_extreme"),
            prev_extreme["trade_date"].alias("previous_date"),
        )
    )


def find_patterns(prices: DataFrame) -> DataFrame:
    """Return one row per valid candle and matching pattern: doji, hammer, bullish or bearish engulfing."""
    is_valid = (
        ~any_price_matches(lambda price: ~is_positive(price))
        & ~is_inconsistent_candle()
    )
    candles = daily_bars(prices.filter(is_valid), PRICE_COLUMNS).withColumns(
        {"prev_open": previous("open_price"), "prev_close": previous("close_price")}
    )
    open_, high, low, close = (col(name) for name in PRICE_COLUMNS)
    prev_open = col("prev_open")
    prev_close = col("prev_close")
    body = F.abs(close - open_)
    upper_shadow = high - greatest(open_, close)
    lower_shadow = least(open_, close) - low
    patterns = {
        "doji": _exceeds(high, low) & ~_exceeds(body, (high - low) / 10),
        "hammer": _exceeds(body, lit(0.0))
        & ~_exceeds(2 * body, lower_shadow)
        & ~_exceeds(upper_shadow, body),
        "bullish_engulfing": _exceeds(prev_open, prev_close)
        & _exceeds(prev_close, open_)
        & _exceeds(close, prev_open),
        "bearish_engulfing": _exceeds(prev_close, prev_open)
        & _exceeds(open_, prev_close)
        & _exceeds(prev_open, close),
    }
    matched_patterns = array_compact(
        array(*[when(condition, name) for name, condition in patterns.items()])
    )
    return candles.select(*BAR_KEY, explode(matched_patterns).alias("pattern"))


def _exceeds(left: Column, right: Column) -> Column:
    return left - right > PRICE_TOLERANCE


@query
def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily moves of 10% or more in the price history."""
    return find_spikes(DAILY_PRICES.read(spark, data_dir))


@query
def flash_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find live prices that drop by at least 10% and recover within 30 seconds."""
    return find_flash_crashes(LIVE_TICKS.read(spark, data_dir))


@query
def volume_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a ticker traded at least three times its trailing median volume."""
    return find_volume_surges(DAILY_PRICES.read(spark, data_dir))


@query
def year_high_low_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new 52-week closing highs and lows."""
    return find_breakouts(DAILY_PRICES.read(spark, data_dir))


@query
def candlestick_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find doji, hammer and engulfing candlestick patterns for all tickers."""
    return find_patterns(DAILY_PRICES.read(spark, data_dir))
