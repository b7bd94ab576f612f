"""Reference data derived from price history: date bounds, ticker listings and attribute history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    greatest,
    last,
    lead,
    lit,
    row_number,
    struct,
)

from wickline.catalog import query
from wickline.defaults import DEFAULT_GAINER_SPAN_DAYS, PREFERRED_TICKER
from wickline.operators.bars import (
    ticker_window,
    daily_bars,
    with_trade_date,
    market_days,
)
from wickline.operators.latest import last_non_null
from wickline.operators.ordering import numbered
from wickline.operators.runs import changes, cumulative_window
from wickline.sources.tables import DAILY_PRICES

ATTRIBUTES = ("company_name", "sector", "industry")


def find_date_bounds(prices: DataFrame) -> DataFrame:
    """Return one row with the first and last market day, the default top gainers start date and the day count."""
    first_date = F.min("trade_date")
    last_date = F.max("trade_date")
    return market_days(prices).agg(
        first_date.alias("first_date"),
        last_date.alias("last_date"),
        greatest(first_date, date_sub(last_date, DEFAULT_GAINER_SPAN_DAYS)).alias(
            "default_start"
        ),
        count("*").alias("day_count"),
    )


def get_current_listings(prices: DataFrame) -> DataFrame:
    """Return each ticker's first and last trade date and the latest non-null value of each attribute."""
    return (
        with_trade_date(prices)
        .groupBy("ticker")
        .agg(
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            *[
                last_non_null(name, "trade_date", "row_id").alias(name)
                for name in ATTRIBUTES
            ],
        )
    )


def list_tickers(
    prices: DataFrame, preferred_ticker: str = PREFERRED_TICKER
) -> DataFrame:
    """Return listings numbered by first appearance. The default is `preferred_ticker`, falling back to the first."""
    listings = numbered(get_current_listings(prices), ["first_date", "ticker"], "place")
    preferred_rank = (
        listings.filter(col("ticker") == preferred_ticker).select("place").scalar()
    )
    is_default = col("place") == coalesce(preferred_rank, lit(1))
    return listings.select(
        "ticker",
        "place",
        "first_date",
        "last_date",
        *ATTRIBUTES,
        is_default.alias("is_default"),
    )


def get_default_ticker(
    prices: DataFrame, preferred_ticker: str = PREFERRED_TICKER
) -> str | None:
    """Return the ticker to chart by default, or None if there are no prices."""
    sort_key = struct(col("ticker") != preferred_ticker, "trade_date", "ticker")
    return with_trade_date(prices).agg(F.min(sort_key)["ticker"]).first()[0]


def build_attribute_history(prices: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each ticker's name, sector and industry; valid_to is exclusive.

    Null attributes are treated as missing data rather than changes, and are forward-filled.
    """
    filled_bars = daily_bars(prices, ATTRIBUTES).withColumns(
        {
            name: last(name, ignorenulls=True).over(cumulative_window(ticker_window()))
            for name in ATTRIBUTES
        }
    )
    version_starts = filled_bars.withColumn(
        "is_new", changes(struct(*ATTRIBUTES), ticker_window())
    ).filter("is_new")
    return version_starts.select(
        "ticker",
        row_number().over(ticker_window()).alias("version_no"),
        *ATTRIBUTES,
        col("trade_date").alias("valid_from"),
        lead("trade_date").over(ticker_window()).alias("valid_to"),
    )


@query
def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounds for the dashboard's date pickers and the default date range for top gainers."""
    return find_date_bounds(DAILY_PRICES.read(spark, data_dir))


@query
def ticker_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selectable tickers numbered by first appearance, with their current names and a default flag."""
    return list_tickers(DAILY_PRICES.read(spark, data_dir))


@query
def ticker_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective-dated versions of each ticker's name, sector and industry."""
    return build_attribute_history(DAILY_PRICES.read(spark, data_dir))
