"""K-means clustering of standardised features."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count_distinct,
    lit,
    stddev_pop,
    struct,
)

from wickline.functions.numbers import finite

RESTARTS = 4


def with_cluster_no(
    df: DataFrame, features: Sequence[Column], num_clusters: int
) -> DataFrame:
    """Add a zero-based cluster_no. Features are standardised over all rows; constant or non-finite ones become 0.

    K-means can converge to a poor local optimum, so several restarts run in parallel and the lowest-cost model is
    kept. `df` is read several times.
    """
    features = [finite(feature) for feature in features]
    stat_aggs = [struct(avg(feature), stddev_pop(feature)) for feature in features]
    distinct_count, *stats = df.agg(count_distinct(*features), *stat_aggs).first()
    num_clusters = min(num_clusters, distinct_count)
    if num_clusters < 2:
        return df.withColumn("cluster_no", lit(0))
    scaled = [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(features, stats)
    ]
    points = df.withColumn(
        "features",
        array_to_vector(array(*[coalesce(value, lit(0.0)) for value in scaled])),
    )

    @inheritable_thread_target(df.sparkSession)
    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters, seed=seed, maxIter=100, tol=1e-2, predictionCol="cluster_no"
        ).fit(points)

    with ThreadPoolExecutor(RESTARTS) as pool:
        best_model = min(
            pool.map(fit, range(RESTARTS)), key=lambda model: model.summary.trainingCost
        )
    return best_model.transform(points).drop("features")
