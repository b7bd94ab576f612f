"""Batch processing of the dashboard request log.

Requests are skewed towards a few date ranges and tickers, so they are deduplicated and each result is computed once.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    lit,
    max_by,
    min_by,
    sequence,
    size,
    try_divide,
    unix_micros,
    when,
    xxhash64,
)

from wickline.catalog import query
from wickline.defaults import LIVE_START_DATE, MAX_GAINER_SPAN_DAYS, TOP_COUNT
from wickline.functions.candles import PRICE_COLUMNS
from wickline.functions.columns import first_matching_label
from wickline.functions.dates import before_day, utc_day
from wickline.functions.labels import in_billions
from wickline.functions.numbers import (
    finite,
    floor_divide,
    is_finite,
    percent_change,
    sum_or_zero,
)
from wickline.operators.asof import latest_as_of
from wickline.operators.bars import (
    with_trade_date,
    build_history_candles,
    collect_in_day_order,
    merge_live_and_history,
    on_trade_days,
    ticks_to_candles,
)
from wickline.operators.latest import last_non_null, latest_per_key
from wickline.operators.ordering import top_per_group
from wickline.operators.partitions import repartition_by_keys
from wickline.operators.pruning import collect_distinct_days
from wickline.operators.ranges import RANGE_KEY, aggregate_over_ranges
from wickline.plans.charts import CHART_PRICES
from wickline.plans.gainers import (
    MOVE_COLUMNS,
    SHARE_KEY,
    gainer_sort_order,
    filter_valid_share_rows,
)
from wickline.plans.sectors import sector_days
from wickline.sources.tables import DAILY_PRICES, LIVE_TICKS, VIEW_REQUESTS
from wickline.storage.scratch import materialize

_PRICE_LISTS = {
    "opens": "open_price",
    "highs": "high_price",
    "lows": "low_price",
    "closes": "close_price",
}

# Sentinel timestamp in microseconds that sorts before every tick.
_MIN_TIMESTAMP = -(2**62)


def check_ranges(requests: DataFrame, prices: DataFrame) -> DataFrame:
    """Label each range request 'incomplete', 'too_long' (gainers only), 'empty' or 'ok', and count its price rows."""
    range_requests = requests.filter(col("panel").isin("gainers", "sectors"))
    daily_counts = prices.groupBy(utc_day("trade_ts").alias("trade_date")).agg(
        count("*").alias("covered")
    )
    coverage = aggregate_over_ranges(
        daily_counts, range_requests.select(*RANGE_KEY).distinct(), [], _sums("covered")
    )
    status_rules = {
        "incomplete": _span_days().isNull(),
        "too_long": (col("panel") == "gainers") & (_span_days() > MAX_GAINER_SPAN_DAYS),
        "empty": col("covered").isNull(),
    }
    price_rows = when(col("status").isin("ok", "empty"), coalesce("covered", lit(0)))
    return (
        range_requests.select("request_id", "panel", *RANGE_KEY)
        .distinct()
        .join(coverage, list(RANGE_KEY), "left")
        .withColumn("status", first_matching_label(status_rules, otherwise="ok"))
        .select(
            "request_id",
            "panel",
            _span_days().alias("span_days"),
            "status",
            price_rows.alias("price_rows"),
        )
    )


def rank_gainers_per_range(
    requests: DataFrame, prices: DataFrame, top_n: int = TOP_COUNT
) -> DataFrame:
    """Rank the top gainers for each distinct, valid date range requested in the gainers panel."""
    is_valid_request = (col("panel") == "gainers") & _span_days().between(
        0, MAX_GAINER_SPAN_DAYS
    )
    ranges = requests.filter(is_valid_request).select(*RANGE_KEY).distinct()
    agg_exprs = [
        min_by("open_start", "open_date").alias("open_start"),
        F.min("open_date").alias("open_date"),
        max_by("close_end", "close_date").alias("close_end"),
        F.max("close_date").alias("close_date"),
        *_sums("total_volume"),
    ]
    requested_days = collect_distinct_days(
        ranges.select(explode(sequence(*RANGE_KEY)).alias("day")), "day"
    )
    requested_prices = prices.filter(on_trade_days(requested_days))
    row_count, share_count = requested_prices.agg(
        count("*"), approx_count_distinct(xxhash64(*SHARE_KEY))
    ).first()
    # Partition by share so that range aggregation needs no further shuffle and each task emits only its top N rows.
    daily_moves = repartition_by_keys(
        _compute_daily_moves(requested_prices),
        SHARE_KEY,
        row_count + share_count * ranges.count(),
    )
    periods = aggregate_over_ranges(
        daily_moves, ranges, SHARE_KEY, agg_exprs, MAX_GAINER_SPAN_DAYS + 1
    )
    moves = periods.withColumn("pct_change", percent_change("open_start", "close_end"))
    ranked = top_per_group(moves, RANGE_KEY, gainer_sort_order(), top_n)
    return ranked.select(*RANGE_KEY, "place", *MOVE_COLUMNS)


def summarise_sectors_per_range(
    requests: DataFrame, sector_stats: DataFrame
) -> DataFrame:
    """Aggregate daily sector statistics over each distinct date range requested in the sectors panel."""
    sector_requests = requests.filter((col("panel") == "sectors") & (_span_days() >= 0))
    ranges = sector_requests.groupBy(*RANGE_KEY).agg(
        count_distinct("request_id").alias("request_count")
    )
    sum_cols = {
        "day_count": lit(1),
        "priced_days": col("avg_close_price").isNotNull().cast("int"),
        "price_sum": col("avg_close_price"),
        "total_volume": coalesce("total_volume", lit(0)),
    }
    daily = (
        sector_stats.filter(col("sector").isNotNull())
        .withColumnRenamed("date_only", "trade_date")
        .withColumns(sum_cols)
    )
    return aggregate_over_ranges(daily, ranges, ["sector"], _sums(*sum_cols)).select(
        *RANGE_KEY,
        "sector",
        "request_count",
        "day_count",
        try_divide("price_sum", "priced_days").alias("avg_close_price"),
        "total_volume",
        in_billions("total_volume").alias("total_volume_billion"),
    )


def prepare_charts(
    requests: DataFrame,
    prices: DataFrame,
    ticks: DataFrame,
    cutoff: date = LIVE_START_DATE,
) -> DataFrame:
    """Build one row per requested ticker and chart type, with dates and prices as parallel arrays.

    Each array has at most one element per calendar day. Price arrays that the chart type does not plot are null.
    """
    is_chart = (
        (col("panel") == "chart")
        & col("ticker").isNotNull()
        & col("chart_type").isin(*CHART_PRICES)
    )
    charts = requests.filter(is_chart).select("ticker", "chart_type").distinct()
    # Materialize to get size statistics, so Spark can broadcast a small table and filter both inputs without a shuffle.
    charts = materialize(charts, "requested-charts")
    history, live = (df.join(charts, "ticker", "left_semi") for df in (prices, ticks))
    candles = merge_live_and_history(
        build_history_candles(history, cutoff), ticks_to_candles(live), ["tick_id"]
    )
    series = candles.groupBy("ticker").agg(
        collect_in_day_order(*PRICE_COLUMNS).alias("points")
    )
    points = coalesce("points", array().cast(series.schema["points"].dataType))

    def is_plotted(price_col: str) -> Column:
        return col("chart_type").isin(
            [chart for chart, columns in CHART_PRICES.items() if price_col in columns]
        )

    return charts.join(series, "ticker", "left").select(
        "ticker",
        "chart_type",
        size(points).alias("point_count"),
        points["trade_date"].alias("trade_dates"),
        *[
            when(is_plotted(price_col), points[price_col]).alias(name)
            for name, price_col in _PRICE_LISTS.items()
        ],
    )


def quote_at_requests(
    requests: DataFrame,
    ticks: DataFrame,
    prices: DataFrame,
    cutoff: date = LIVE_START_DATE,
) -> DataFrame:
    """As-of join each chart request to the latest tick ('live'), or else the last close before `cutoff` ('history')."""
    chart_requests = requests.filter(col("panel") == "chart").select(
        "request_id", "ticker", unix_micros("requested_ts").alias("time")
    )
    live = ticks.filter(is_finite("close_price")).select(
        "ticker", unix_micros("msg_ts").alias("time"), "tick_id", "close_price"
    )
    last_closes = (
        with_trade_date(
            prices.filter(before_day("trade_ts", cutoff) & is_finite("close_price"))
        )
        .groupBy("ticker")
        .agg(last_non_null("close_price", "trade_date", "row_id").alias("close_price"))
        .withColumn("time", lit(_MIN_TIMESTAMP))
    )
    quotes = latest_per_key(live, ["ticker", "time"], ["tick_id"]).unionByName(
        last_closes, allowMissingColumns=True
    )
    matched_quotes = latest_as_of(chart_requests, quotes, "ticker")

    quote = col("event")
    is_live = quote["tick_id"].isNotNull()
    return (
        chart_requests.distinct()
        .join(matched_quotes, ["ticker", "time"], "left")
        .select(
            "request_id",
            "ticker",
            first_matching_label(
                {"live": is_live, "history": quote.isNotNull()}, otherwise="none"
            ).alias("origin"),
            "event.close_price",
            "event.tick_id",
            when(is_live, floor_divide(col("time") - quote["time"], 1000)).alias(
                "age_ms"
            ),
        )
    )


def _compute_daily_moves(prices: DataFrame) -> DataFrame:
    """Compute the volume, first open and last close per share and day, with a date for each non-null price."""

    def row_id_if_finite(price_col: str) -> Column:
        return when(is_finite(price_col), col("row_id"))

    return (
        filter_valid_share_rows(prices)
        .groupBy(*SHARE_KEY, "trade_date")
        .agg(
            min_by(finite("open_price"), row_id_if_finite("open_price")).alias(
                "open_start"
            ),
            max_by(finite("close_price"), row_id_if_finite("close_price")).alias(
                "close_end"
            ),
            sum_or_zero("volume").alias("total_volume"),
        )
        .withColumn("open_date", when(col("open_start").isNotNull(), col("trade_date")))
        .withColumn("close_date", when(col("close_end").isNotNull(), col("trade_date")))
    )


def _sums(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _span_days() -> Column:
    return datediff("end_date", "start_date")


@query
def validate_range_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate requests against the dashboard's date-range rules and count the price rows in each range."""
    return check_ranges(
        VIEW_REQUESTS.read(spark, data_dir), DAILY_PRICES.read(spark, data_dir)
    )


@query
def top_gainers_by_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers for each requested date range."""
    return rank_gainers_per_range(
        VIEW_REQUESTS.read(spark, data_dir), DAILY_PRICES.read(spark, data_dir)
    )


@query
def sector_summary_by_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean price and total volume per sector for each requested date range."""
    sector_stats = sector_days(DAILY_PRICES.read(spark, data_dir))
    return summarise_sectors_per_range(
        VIEW_REQUESTS.read(spark, data_dir), sector_stats
    )


@query
def requested_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candlestick or close-line series for each requested chart, combining historical and live data."""
    return prepare_charts(
        VIEW_REQUESTS.read(spark, data_dir),
        DAILY_PRICES.read(spark, data_dir),
        LIVE_TICKS.read(spark, data_dir),
    )


@query
def quote_as_of_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quote and its age as of each chart request."""
    return quote_at_requests(
        VIEW_REQUESTS.read(spark, data_dir),
        LIVE_TICKS.read(spark, data_dir),
        DAILY_PRICES.read(spark, data_dir),
    )
