"""Price chart datasets: history merged with live ticks, at any zoom level."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    product,
    row_number,
    sequence,
    struct,
    trunc,
    try_divide,
    when,
)

from wickline.catalog import query
from wickline.defaults import LIVE_START_DATE, SPLIT_RATIOS
from wickline.functions.candles import PRICE_COLUMNS
from wickline.functions.numbers import floor_divide, is_positive, positive, sum_or_zero
from wickline.operators.bars import (
    BAR_KEY,
    ticker_window,
    close_bars,
    build_history_candles,
    merge_live_and_history,
    market_days,
)
from wickline.operators.partitions import repartition_by_keys
from wickline.operators.runs import cumulative_window
from wickline.sources.landed import (
    LANDING_ORDER,
    parse_landed_ticks,
    filter_chartable_ticks,
)
from wickline.sources.tables import DAILY_PRICES, LANDED_LINES

# Price columns required by each chart type.
CHART_PRICES = {"candlestick": PRICE_COLUMNS, "line": ("close_price",)}

ZOOM_GRAINS = ("week", "month", "year")


def merge_series(
    prices: DataFrame,
    ticks: DataFrame,
    cutoff: date = LIVE_START_DATE,
    ticker: str | None = None,
) -> DataFrame:
    """Merge history before `cutoff` with landed ticks of any date into one candle per ticker and day.

    Deduplication keeps whole rows: live data takes precedence over history, then the last write within each source.
    """
    order_by = [name for name in LANDING_ORDER if name in ticks.columns]
    series = merge_live_and_history(
        build_history_candles(prices, cutoff), filter_chartable_ticks(ticks), order_by
    ).drop("live_rows")
    return series if ticker is None else series.filter(col("ticker") == ticker)


def select_chart_points(series: DataFrame, chart_type: str) -> DataFrame:
    """Select the columns for a 'candlestick' or 'line' chart, sorted for plotting."""
    if chart_type not in CHART_PRICES:
        raise ValueError(
            f"chart_type must be one of {sorted(CHART_PRICES)}, not {chart_type!r}"
        )
    return series.select(*BAR_KEY, *CHART_PRICES[chart_type]).orderBy(*BAR_KEY)


def resample(prices: DataFrame, grains: tuple[str, ...] = ZOOM_GRAINS) -> DataFrame:
    """Roll up daily bars to candles at each grain. Weeks start on Monday, and invalid prices are ignored."""
    periods = [
        struct(
            lit(grain).alias("grain"), trunc("trade_date", grain).alias("period_start")
        )
        for grain in grains
    ]
    bars = close_bars(prices, "open_price", "high_price", "low_price", "volume")
    # Partition by ticker first to avoid shuffling the rows after they are exploded per grain.
    return (
        repartition_by_keys(bars, ["ticker"], prices.count())
        .select("*", inline(array(*periods)))
        .groupBy("ticker", "grain", "period_start")
        .agg(
            min_by(
                "open_price", when(is_positive("open_price"), col("trade_date"))
            ).alias("open_price"),
            F.max(positive("high_price")).alias("high_price"),
            F.min(positive("low_price")).alias("low_price"),
            max_by("close_price", "trade_date").alias("close_price"),
            sum_or_zero("volume").alias("volume"),
            count("*").alias("bar_count"),
        )
    )


def downsample(prices: DataFrame, num_buckets: int = 50) -> DataFrame:
    """Split each ticker's close series into equal buckets and keep the first, last, lowest and highest bar of each.

    These four render the same line as the full series when a bucket is one pixel wide (M4; Jugel et al., VLDB 2014).
    """
    full_window = ticker_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered_bars = close_bars(prices).withColumns(
        {
            "bar_no": row_number().over(ticker_window()).cast("bigint") - 1,
            "bar_count": count("*").over(full_window),
        }
    )
    bucket_no = floor_divide(num_buckets * col("bar_no"), col("bar_count")).cast("int")
    bar = struct("trade_date", "close_price")
    m4_points = array(
        F.min(bar),
        F.max(bar),
        min_by(bar, struct("close_price", "trade_date")),
        min_by(bar, struct(-col("close_price"), "trade_date")),
    )
    return (
        numbered_bars.groupBy("ticker", bucket_no.alias("bucket_no"))
        .agg(array_distinct(m4_points).alias("kept"))
        .select("ticker", "bucket_no", inline("kept"))
        .select(*BAR_KEY, "bucket_no", "close_price")
    )


def fill_forward(prices: DataFrame) -> DataFrame:
    """Forward-fill closes over market days from a ticker's first bar to its last; price_date is the source date."""
    calendar = broadcast(market_days(prices))
    last_day_no = coalesce(lead("day_no").over(ticker_window()) - 1, "day_no")
    spans = (
        close_bars(prices)
        .join(calendar, "trade_date")
        .withColumn("last_day_no", last_day_no)
    )
    filled_closes = spans.select(
        "ticker",
        "close_price",
        col("trade_date").alias("price_date"),
        explode(sequence("day_no", "last_day_no")).alias("day_no"),
    )
    is_filled = col("price_date") < col("trade_date")
    return filled_closes.join(calendar, "day_no").select(
        *BAR_KEY, "close_price", "price_date", is_filled.alias("is_filled")
    )


def adjust_candles(prices: DataFrame) -> DataFrame:
    """Scale candles to the adjusted close to remove price discontinuities at splits and dividends.

    `later_splits` is the cumulative split factor (current shares per share held on that day), and `adjusted_volume`
    is the volume in current shares. Invalid prices become null.
    """
    descending_window = Window.partitionBy("ticker").orderBy(desc("trade_date"))
    adj_factor = col("adj_close") / col("close_price")
    factor_ratio = col("step")
    split_ratio = when(~factor_ratio.between(*SPLIT_RATIOS), factor_ratio).otherwise(
        1.0
    )
    cols_to_scale = [name for name in PRICE_COLUMNS if name != "close_price"]
    return (
        close_bars(
            prices.filter(is_positive("adj_close")),
            *cols_to_scale,
            "adj_close",
            "volume",
        )
        .withColumn(
            "step", try_divide(lag(adj_factor).over(descending_window), adj_factor)
        )
        .withColumn(
            "later_splits",
            product(split_ratio).over(cumulative_window(descending_window)),
        )
        .select(
            *BAR_KEY,
            *[(positive(name) * adj_factor).alias(name) for name in cols_to_scale],
            col("adj_close").alias("close_price"),
            "later_splits",
            (col("volume") * col("later_splits")).alias("adjusted_volume"),
        )
    )


@query
def hybrid_series(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = LIVE_START_DATE,
    ticker: str | None = None,
) -> DataFrame:
    """Return one candlestick series per ticker, combining history before the cutoff with landed live ticks."""
    ticks = parse_landed_ticks(LANDED_LINES.read(spark, data_dir))
    return merge_series(DAILY_PRICES.read(spark, data_dir), ticks, cutoff, ticker)


@query
def resampled_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly, monthly and yearly candles for zoomed-out charts."""
    return resample(DAILY_PRICES.read(spark, data_dir))


@query
def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each close series to at most 200 points, preserving peaks and troughs."""
    return downsample(DAILY_PRICES.read(spark, data_dir))


@query
def forward_filled_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's close series with missing market days forward-filled."""
    return fill_forward(DAILY_PRICES.read(spark, data_dir))


@query
def split_adjusted_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's candles and volumes, adjusted for subsequent splits and dividends."""
    return adjust_candles(DAILY_PRICES.read(spark, data_dir))
