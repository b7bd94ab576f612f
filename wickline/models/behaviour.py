"""Clustering and sector classification of tickers based on trading behaviour."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    last,
    lit,
    log,
    nullif,
    percentile,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    unix_date,
    when,
)

from wickline.catalog import query
from wickline.defaults import MIN_RETURNS
from wickline.functions.numbers import clamp, has_variation
from wickline.operators.bars import adjusted_bars, ticker_window, with_returns
from wickline.operators.clustering import with_cluster_no
from wickline.sources.tables import DAILY_PRICES
from wickline.storage.scratch import materialize

# Returns are scaled by the ticker's median non-zero absolute return, then clipped so that no single day dominates.
_MAX_SCALED_RETURN = 4.0

# An out-of-range day on which every ticker has a zero return, so the join on day pairs each ticker with every sector.
_SENTINEL_DAY = -(2**31)


def cluster_tickers(
    prices: DataFrame, num_clusters: int = 4, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Cluster tickers by the logarithms of their volatility, mean price and mean volume."""
    feature_columns = ("return_stddev", "mean_price", "mean_volume")
    profiles = (
        with_returns(adjusted_bars(prices, "volume"))
        .groupBy("ticker")
        .agg(
            (
                (count("daily_return") >= min_returns) & has_variation("daily_return")
            ).alias("has_moved"),
            stddev_samp("daily_return").alias("return_stddev"),
            avg("adj_close").alias("mean_price"),
            avg(when(col("volume") > 0, col("volume"))).alias("mean_volume"),
        )
        .filter(col("has_moved") & col("mean_volume").isNotNull())
        .select("ticker", *feature_columns)
    )
    return with_cluster_no(
        materialize(profiles, "profiles"),
        [log(name) for name in feature_columns],
        num_clusters,
    )


def predict_sectors(prices: DataFrame, min_returns: int = MIN_RETURNS) -> DataFrame:
    """Assign each ticker to the sector whose other members have the most similar returns.

    This is a nearest-centroid classifier using cosine similarity on market-adjusted returns. Each ticker is excluded
    from its own sector's centroid (leave-one-out), so predictions for labelled tickers give a fair estimate of accuracy
    on unlabelled ones.
    """
    scaled_returns = materialize(
        _compute_scaled_returns(prices, min_returns), "scaled-moves"
    )
    day_window = Window.partitionBy("day")
    centroids = materialize(
        scaled_returns.groupBy("day", col("known_sector").alias("sector"))
        .agg(count("*").alias("members"), F.sum("move").alias("move_sum"))
        .withColumn(
            "market",
            F.sum("move_sum").over(day_window) / F.sum("members").over(day_window),
        ),
        "sector-centroids",
    )

    is_own_sector = col("sector").eqNullSafe(col("known_sector")).cast("int")
    peer_count = col("members") - is_own_sector
    centroid = (
        col("move_sum") - is_own_sector * col("move") - peer_count * col("market")
    )
    similarity = try_divide(
        F.sum((col("move") - col("market")) * centroid),
        sqrt(F.sum(centroid * centroid)),
    )
    scores = (
        scaled_returns.join(centroids, "day")
        .groupBy("ticker", "known_sector", "sector")
        .agg(similarity.alias("alignment"), F.max(peer_count).alias("others"))
    )
    candidate = when(
        col("sector").isNotNull() & (col("others") > 0),
        struct("alignment", "others", "sector"),
    )
    return scores.groupBy("ticker", "known_sector").agg(
        F.max(candidate)["sector"].alias("predicted_sector")
    )


def _compute_scaled_returns(prices: DataFrame, min_returns: int) -> DataFrame:
    full_window = ticker_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    median_abs_return = percentile(nullif(F.abs("daily_return"), lit(0.0)), 0.5)
    bars = with_returns(adjusted_bars(prices, "sector")).withColumns(
        {
            "known_sector": last("sector", ignorenulls=True).over(full_window),
            "returns": count("daily_return").over(full_window),
            "typical": median_abs_return.over(Window.partitionBy("ticker")),
        }
    )
    scaled_return = clamp(
        col("daily_return") / col("typical"), -_MAX_SCALED_RETURN, _MAX_SCALED_RETURN
    )
    return bars.filter(col("returns") >= min_returns).select(
        "ticker",
        "known_sector",
        when(col("daily_return").isNull(), _SENTINEL_DAY)
        .otherwise(unix_date("trade_date"))
        .alias("day"),
        coalesce(scaled_return, lit(0.0)).alias("move"),
    )


@query
def ticker_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers into four clusters by volatility, price level and liquidity, regardless of sector."""
    return cluster_tickers(DAILY_PRICES.read(spark, data_dir))


@query
def infer_missing_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each ticker's sector from its price behaviour, so unlabelled tickers can be included in sector analysis."""
    return predict_sectors(DAILY_PRICES.read(spark, data_dir))
