"""SparkSession setup with recommended settings for these jobs. The settings do not affect results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Joins on ticker, sector or file have hot keys; split skewed partitions even at the cost of an extra shuffle.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Recording the Python call site of every column expression would take longer than planning a micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No job adds JARs to its session. Disabling per-session class loaders lets streams reuse compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    app_name: str = "wickline",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply defaults for config keys that are not already set, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


@contextmanager
def defaults_applied(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply defaults for config keys that are not already set, and unset them on exit."""
    applied_keys = set_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_parallelism(spark: SparkSession) -> int:
    """Return the target task count for cases where Spark cannot choose it adaptively.

    In local mode this is the number of cores. A cluster may still be scaling up, so the number of shuffle partitions
    is used as a lower bound there.
    """
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_single_machine(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )
