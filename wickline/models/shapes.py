"""Similarity search for historical chart segments that resemble a ticker's latest segment."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    row_number,
    size,
    stddev_pop,
    transform,
    when,
)

from wickline.catalog import query
from wickline.functions.numbers import floor_divide, is_positive, has_variation
from wickline.operators.bars import adjusted_bars, collect_in_day_order
from wickline.operators.neighbours import find_cross_owner_neighbours
from wickline.sources.tables import DAILY_PRICES
from wickline.storage.scratch import materialize


def extract_chart_shapes(prices: DataFrame, segment_length: int = 20) -> DataFrame:
    """Split each ticker's bars into full segments, counting back from the latest, and standardise non-constant ones.

    Each shape has mean 0 and standard deviation 1, so it is independent of price level and volatility.
    """
    bar_offset = (
        row_number().over(Window.partitionBy("ticker").orderBy(desc("trade_date"))) - 1
    )
    segments = (
        adjusted_bars(prices)
        .withColumn("stretch_no", floor_divide(bar_offset, segment_length))
        .groupBy("ticker", "stretch_no")
        .agg(
            F.max("trade_date").alias("end_date"),
            collect_in_day_order("adj_close")["adj_close"].alias("closes"),
            avg("adj_close").alias("mean"),
            when(has_variation("adj_close"), stddev_pop("adj_close")).alias("spread"),
        )
        .filter((size("closes") == segment_length) & is_positive("spread"))
    )
    return segments.select(
        "ticker",
        "end_date",
        transform("closes", lambda close: (close - col("mean")) / col("spread")).alias(
            "shape"
        ),
        (col("end_date") == F.max("end_date").over(Window.partitionBy("ticker"))).alias(
            "is_latest"
        ),
    )


def find_similar_charts(
    prices: DataFrame, k: int = 5, segment_length: int = 20
) -> DataFrame:
    """Match each ticker's latest shape to its `k` approximate nearest in other tickers, with exact distances."""
    shapes = materialize(extract_chart_shapes(prices, segment_length), "shapes").toDF(
        "owner", "item", "vector", "is_query"
    )
    return find_cross_owner_neighbours(shapes, k).select(
        col("owner").alias("ticker"),
        "place",
        col("match_owner").alias("match_ticker"),
        col("match_item").alias("match_end"),
        "distance",
    )


@query
def similar_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each ticker's latest chart shape, find the five most similar segments in other tickers' history."""
    return find_similar_charts(DAILY_PRICES.read(spark, data_dir))
