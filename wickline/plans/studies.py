"""A backtest and an event study that evaluate trading signals against subsequent returns.

Both use the adjusted close so that a stock split is not mistaken for a signal or a loss.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    expm1,
    inline,
    lead,
    lit,
    log,
    row_number,
    struct,
    when,
    year,
)

from wickline.catalog import query
from wickline.defaults import SPIKE_PERCENT
from wickline.functions.candles import classify_move
from wickline.functions.numbers import percent_change
from wickline.operators.bars import adjusted_bars, ticker_window, previous
from wickline.plans.indicators import CROSSOVER_MARGIN
from wickline.sources.tables import DAILY_PRICES


def backtest_crossovers(
    prices: DataFrame, fast: int = 20, slow: int = 50, cost: float = 0.001
) -> DataFrame:
    """Compare buy-and-hold with holding each ticker only while its fast moving average is above the slow one.

    Each bar's position depends only on earlier bars. Every trade incurs `cost` as a fraction of capital.
    """

    def trailing_avg(period: int) -> Column:
        return avg("adj_close").over(ticker_window().rowsBetween(-period, -1))

    is_past_warmup = row_number().over(ticker_window()) > slow
    bars = adjusted_bars(prices).withColumns(
        {
            "is_tested": is_past_warmup,
            "is_held": is_past_warmup
            & (trailing_avg(fast) - trailing_avg(slow) > CROSSOVER_MARGIN),
            "growth": log("adj_close") - log(previous("adj_close")),
        }
    )
    trade_count = count_if("is_traded")
    strategy_log_return = F.sum(when(col("is_held"), col("growth")).otherwise(0.0))
    return (
        bars.withColumn("is_traded", col("is_held") != previous("is_held"))
        .filter("is_tested")
        .groupBy("ticker")
        .agg(
            count("*").alias("bar_count"),
            count_if("is_held").alias("bars_held"),
            trade_count.alias("trade_count"),
            (exp(strategy_log_return) * F.pow(lit(1 - cost), trade_count) - 1).alias(
                "strategy_return"
            ),
            expm1(F.sum("growth")).alias("holding_return"),
        )
    )


def analyze_forward_returns(
    prices: DataFrame,
    horizons: Sequence[int] = (1, 5, 20),
    threshold_pct: float = SPIKE_PERCENT,
) -> DataFrame:
    """Summarize forward returns after 'spike', 'crash' and 'ordinary' days, by year and horizon (in bars)."""
    close = col("adj_close")
    pct_change = col("move")
    forward_returns = [
        struct(
            lit(horizon).alias("bars_later"),
            (lead(close, horizon).over(ticker_window()) / close - 1).alias("change"),
        )
        for horizon in horizons
    ]
    event_type = when(
        F.abs(pct_change) >= threshold_pct, classify_move(pct_change)
    ).otherwise("ordinary")
    return (
        adjusted_bars(prices)
        .withColumns(
            {
                "move": percent_change(previous(close), close),
                "outcomes": array(*forward_returns),
            }
        )
        .filter(pct_change.isNotNull())
        .select(
            year("trade_date").alias("trade_year"),
            event_type.alias("kind"),
            inline("outcomes"),
        )
        .filter(col("change").isNotNull())
        .groupBy("trade_year", "kind", "bars_later")
        .agg(
            count("*").alias("event_count"),
            avg("change").alias("mean_return"),
            avg((col("change") > 0).cast("double")).alias("rising_share"),
        )
    )


@query
def crossover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a 20/50-bar moving average crossover strategy against buy-and-hold for each ticker."""
    return backtest_crossovers(DAILY_PRICES.read(spark, data_dir))


@query
def spike_aftermath(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether spikes and crashes continue or reverse over the next day, week and month."""
    return analyze_forward_returns(DAILY_PRICES.read(spark, data_dir))
