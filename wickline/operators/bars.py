"""Daily bars and their returns.

Raw prices can have any number of rows per ticker. Bars are deduplicated by aggregation to one row per ticker and
day, so sorting or collecting a ticker's bars in one task is bounded by the number of days, not the table size.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    lag,
    lit,
    max_by,
    row_number,
    sort_array,
    struct,
    unix_date,
    when,
)

from wickline.functions.candles import CANDLE_COLUMNS, finite_candle_columns
from wickline.functions.dates import before_day, iso_date, utc_day, within_days
from wickline.functions.numbers import is_positive
from wickline.operators.latest import latest_per_key
from wickline.operators.pruning import any_of, coalesce_spans

BAR_KEY = ("ticker", "trade_date")


def ticker_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by trade_date."""
    return Window.partitionBy("ticker").orderBy("trade_date")


def previous(column: Column | str) -> Column:
    """Return the value from the ticker's previous bar, regardless of date gaps."""
    return lag(column).over(ticker_window())


def collect_in_day_order(*columns: Column | str) -> Column:
    """Aggregate a ticker's bars into an array of struct(trade_date, *columns), oldest first."""
    return sort_array(collect_list(struct("trade_date", *columns)))


def with_trade_date(prices: DataFrame) -> DataFrame:
    """Drop rows with a null ticker or timestamp and add the UTC date as trade_date."""
    valid_prices = prices.filter(
        col("ticker").isNotNull() & col("trade_ts").isNotNull()
    )
    return valid_prices.withColumn("trade_date", utc_day("trade_ts"))


def on_trade_days(days: Sequence[date]) -> Column:
    """Build a pushdown predicate for prices on `days`. It may match a few extra days if they are scattered."""
    spans = coalesce_spans((day.toordinal(), day.toordinal()) for day in days)
    return any_of(
        within_days("trade_ts", *map(date.fromordinal, span)) for span in spans
    )


def daily_bars(prices: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate prices by ticker and day, keeping `columns` from the most recently written row."""
    df = with_trade_date(prices).select(*BAR_KEY, "row_id", *columns)
    return latest_per_key(df, BAR_KEY, ["row_id"]).drop("row_id")


def close_bars(prices: DataFrame, *extra_columns: str) -> DataFrame:
    """Build unadjusted close_price bars from rows with a valid close_price."""
    return daily_bars(
        prices.filter(is_positive("close_price")), ["close_price", *extra_columns]
    )


def adjusted_bars(prices: DataFrame, *extra_columns: str) -> DataFrame:
    """Build split- and dividend-adjusted bars from rows with a valid adj_close."""
    return daily_bars(
        prices.filter(is_positive("adj_close")), ["adj_close", *extra_columns]
    )


def volume_bars(prices: DataFrame) -> DataFrame:
    """Build daily volume bars from rows with positive volume."""
    return daily_bars(prices.filter(col("volume") > 0), ["volume"])


def with_returns(bars: DataFrame) -> DataFrame:
    """Add daily_return, the relative change in adj_close since the previous bar; null on a ticker's first bar."""
    return bars.withColumn("daily_return", col("adj_close") / previous("adj_close") - 1)


def daily_returns(prices: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the adjusted bars with a non-null daily_return."""
    return with_returns(adjusted_bars(prices, *extra_columns)).filter(
        col("daily_return").isNotNull()
    )


def return_series(
    bars: DataFrame, *extra_aggs: Column, by: Sequence[str] = ("ticker",)
) -> DataFrame:
    """Collect each group's daily returns into the arrays `days` (epoch days) and `values`, plus any `extra_aggs`."""
    day = unix_date("trade_date").alias("day")
    point = when(col("daily_return").isNotNull(), struct(day, "daily_return"))
    series = bars.groupBy(*by).agg(
        sort_array(collect_list(point)).alias("points"), *extra_aggs
    )
    return series.withColumns(
        {"days": col("points.day"), "values": col("points.daily_return")}
    ).drop("points")


def market_days(prices: DataFrame) -> DataFrame:
    """Return the distinct trade dates, numbered from 1 as day_no.

    There is at most one row per calendar day, so this is safe to sort in one task and to broadcast.
    """
    days = (
        prices.filter(col("trade_ts").isNotNull())
        .select(utc_day("trade_ts").alias("trade_date"))
        .distinct()
    )
    return days.withColumn("day_no", row_number().over(Window.orderBy("trade_date")))


def build_history_candles(prices: DataFrame, before: date) -> DataFrame:
    """Return all candle versions before the given date with their row_id, replacing non-finite prices with null."""
    return with_trade_date(prices.filter(before_day("trade_ts", before))).select(
        *BAR_KEY, *finite_candle_columns(), "row_id"
    )


def ticks_to_candles(ticks: DataFrame) -> DataFrame:
    """Convert batch or streaming ticks to daily candle versions, dropping those without a ticker or valid date."""
    candles = ticks.select(
        "ticker",
        iso_date("trade_date").alias("trade_date"),
        *finite_candle_columns(),
        "tick_id"
    )
    return candles.filter(col("ticker").isNotNull() & col("trade_date").isNotNull())


def merge_live_and_history(
    history: DataFrame, live: DataFrame, live_order_by: Sequence[str]
) -> DataFrame:
    """Return the latest live candle for each ticker and day, falling back to the latest historical one.

    `origin` identifies the source, and `live_rows` counts the live versions.
    """
    versions = history.withColumn("is_live", lit(False)).unionByName(
        live.select(
            *BAR_KEY, *CANDLE_COLUMNS, *live_order_by, lit(True).alias("is_live")
        ),
        allowMissingColumns=True,
    )
    live_rows = count_if("is_live").alias("live_rows")
    origin = when(col("live_rows") > 0, "live").otherwise("history").alias("origin")
    if len(live_order_by) > 1:
        latest = latest_per_key(
            versions, BAR_KEY, ["is_live", *live_order_by, "row_id"], live_rows
        )
    else:
        # With one ordering column per source, a hash aggregate finds the latest version of each without a sort.
        latest_values = [
            when(F.max("is_live"), max_by(name, *live_order_by))
            .otherwise(max_by(name, "row_id"))
            .alias(name)
            for name in CANDLE_COLUMNS
        ]
        latest = versions.groupBy(*BAR_KEY).agg(*latest_values, live_rows)
    return latest.select(*BAR_KEY, origin, *CANDLE_COLUMNS, "live_rows")
