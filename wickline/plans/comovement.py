"""Comovement analysis of sectors and tickers, based on daily returns."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    inline,
    lit,
    stddev_pop,
    struct,
    year,
)

from wickline.catalog import query
from wickline.defaults import MIN_RETURNS
from wickline.functions.numbers import is_positive
from wickline.operators.bars import (
    adjusted_bars,
    daily_returns,
    return_series,
    with_returns,
)
from wickline.operators.components import component_roots
from wickline.operators.correlation import (
    TILE_MEMBERS,
    top_k_selector,
    connectivity_selector,
    correlate_within_groups,
    every_pair,
)
from wickline.operators.factor import compute_leading_factor
from wickline.operators.latest import last_non_null
from wickline.operators.ordering import top_per_group
from wickline.plans.market import compute_sector_returns
from wickline.sources.tables import DAILY_PRICES
from wickline.storage.scratch import materialize

# Peers are ranked at this precision so that floating-point summation order cannot affect the ranking.
COMPARISON_DECIMALS = 9


def correlate_sectors(prices: DataFrame, min_days: int = 20) -> DataFrame:
    """Compute the yearly correlation matrix of mean daily sector returns, with one row per pair."""
    returns = compute_sector_returns(prices).withColumns(
        {"trade_year": year("trade_date"), "daily_return": col("mean_return")}
    )
    series = materialize(
        return_series(returns, by=("trade_year", "sector")), "sector-series"
    )
    pairs = correlate_within_groups(
        series, "trade_year", "sector", min_days, every_pair
    )
    return pairs.withColumnsRenamed({"one": "sector_a", "other": "sector_b"})


def find_peers(
    prices: DataFrame,
    count: int = 3,
    min_days: int = MIN_RETURNS,
    tile_members: int = TILE_MEMBERS,
) -> DataFrame:
    """Return each ticker's top `count` peers in the same industry, ranked by return correlation."""
    selector = top_k_selector(count, COMPARISON_DECIMALS)
    pairs = correlate_within_groups(
        _build_industry_series(prices),
        "industry",
        "ticker",
        min_days,
        selector,
        tile_members,
    )
    symmetric_pairs = array(
        *[
            struct(col(a).alias("ticker"), col(b).alias("peer"))
            for a, b in (("one", "other"), ("other", "one"))
        ]
    )
    order_by = [F.round("correlation", COMPARISON_DECIMALS).desc(), "peer"]
    peers = top_per_group(
        pairs.select("*", inline(symmetric_pairs)), ["ticker"], order_by, count
    )
    return peers.select(
        "ticker", "place", "industry", "peer", "day_count", "correlation"
    )


def group_by_comovement(
    prices: DataFrame,
    threshold: float = 0.6,
    min_days: int = MIN_RETURNS,
    tile_members: int = TILE_MEMBERS,
) -> DataFrame:
    """Group each industry's tickers into connected components, linking pairs with correlation >= `threshold`.

    Each group is identified by its first ticker. An isolated ticker forms its own group.
    """
    series = _build_industry_series(prices)
    edges = correlate_within_groups(
        series,
        "industry",
        "ticker",
        min_days,
        connectivity_selector(threshold),
        tile_members,
    )
    roots = component_roots(edges.select("one", "other")).toDF("ticker", "root")
    non_root_counts = roots.groupBy(col("root").alias("group_ticker")).count()
    return (
        series.join(roots, "ticker", "left")
        .select("ticker", coalesce("root", "ticker").alias("group_ticker"))
        .join(non_root_counts, "group_ticker", "left")
        .select(
            "ticker",
            "group_ticker",
            (coalesce("count", lit(0)) + 1).alias("group_size"),
        )
    )


def extract_market_factor(
    prices: DataFrame, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Compute each ticker's loading on the first principal component of all standardised returns."""
    window = Window.partitionBy("ticker")
    returns = daily_returns(prices).withColumns(
        {
            "returns": F.count("*").over(window),
            "mean": avg("daily_return").over(window),
            "spread": stddev_pop("daily_return").over(window),
        }
    )
    standardised = returns.filter(
        (col("returns") >= min_returns) & is_positive("spread")
    ).withColumn("daily_return", (col("daily_return") - col("mean")) / col("spread"))
    return compute_leading_factor(
        materialize(return_series(standardised), "standard-returns"), "ticker"
    )


def _build_industry_series(prices: DataFrame) -> DataFrame:
    """Materialize each ticker's return series with its latest non-null industry."""
    bars = with_returns(adjusted_bars(prices, "industry"))
    return materialize(
        return_series(bars, last_non_null("industry", "trade_date").alias("industry")),
        "return-series",
    )


@query
def sector_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations of sector returns by year."""
    return correlate_sectors(DAILY_PRICES.read(spark, data_dir))


@query
def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's three most correlated peers within its industry."""
    return find_peers(DAILY_PRICES.read(spark, data_dir))


@query
def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of tickers linked, directly or transitively, by strongly correlated returns."""
    return group_by_comovement(DAILY_PRICES.read(spark, data_dir))


@query
def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's loading on the dominant market factor."""
    return extract_market_factor(DAILY_PRICES.read(spark, data_dir))
