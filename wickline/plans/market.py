"""Market-level analytics: sector indices, market breadth and per-ticker beta."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, count_if, product, when

from wickline.catalog import query
from wickline.defaults import MIN_RETURNS
from wickline.functions.numbers import sum_or_zero
from wickline.functions.statistics import fit_linear_regression
from wickline.operators.bars import close_bars, daily_returns, previous
from wickline.operators.runs import cumulative_window
from wickline.sources.tables import DAILY_PRICES

INDEX_BASE = 100


def compute_sector_returns(prices: DataFrame) -> DataFrame:
    """Compute the mean return and the number of tickers with a return per sector and day."""
    return (
        daily_returns(prices, "sector")
        .filter(col("sector").isNotNull())
        .groupBy("sector", "trade_date")
        .agg(count("*").alias("ticker_count"), avg("daily_return").alias("mean_return"))
    )


def chain_sector_index(prices: DataFrame) -> DataFrame:
    """Build an equal-weighted index per sector by compounding daily mean returns from a base of 100."""
    growth = product(1 + col("mean_return")).over(
        cumulative_window(Window.partitionBy("sector").orderBy("trade_date"))
    )
    return compute_sector_returns(prices).withColumn("index_level", INDEX_BASE * growth)


def measure_breadth(prices: DataFrame) -> DataFrame:
    """Compute daily advancer, decliner and unchanged counts, up and down volume, and the advance-decline line."""
    price_change = col("close_price") - col("prev_close")
    daily_breadth = (
        close_bars(prices, "volume")
        .withColumn("prev_close", previous("close_price"))
        .filter(col("prev_close").isNotNull())
        .groupBy("trade_date")
        .agg(
            count_if(price_change > 0).alias("advancers"),
            count_if(price_change < 0).alias("decliners"),
            count_if(price_change == 0).alias("unchanged"),
            sum_or_zero(when(price_change > 0, col("volume"))).alias("up_volume"),
            sum_or_zero(when(price_change < 0, col("volume"))).alias("down_volume"),
        )
    )
    # The unpartitioned window is safe because it sorts only one row per calendar day.
    ad_line = F.sum(col("advancers") - col("decliners")).over(
        cumulative_window(Window.orderBy("trade_date"))
    )
    return daily_breadth.withColumn("advance_decline_line", ad_line)


def fit_betas(prices: DataFrame, min_returns: int = MIN_RETURNS) -> DataFrame:
    """Regress each ticker's daily returns on the equal-weighted market return."""
    returns = daily_returns(prices)
    # Safe to broadcast: one row per calendar day, regardless of the number of tickers.
    market_returns = broadcast(
        returns.groupBy("trade_date").agg(avg("daily_return").alias("market_return"))
    )
    regression = fit_linear_regression(col("daily_return"), col("market_return"))
    return (
        returns.join(market_returns, "trade_date")
        .groupBy("ticker")
        .agg(
            count("*").alias("return_count"),
            regression.slope.alias("beta"),
            regression.intercept.alias("alpha"),
            regression.r_squared.alias("r_squared"),
        )
        .filter(col("return_count") >= min_returns)
    )


@query
def sector_return_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an equal-weighted index per sector to show long-term trends independent of price levels."""
    return chain_sector_index(DAILY_PRICES.read(spark, data_dir))


@query
def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily advancer and decliner counts and the advance-decline line."""
    return measure_breadth(DAILY_PRICES.read(spark, data_dir))


@query
def ticker_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ticker's beta against the overall market."""
    return fit_betas(DAILY_PRICES.read(spark, data_dir))
