"""Partition sizing for stages whose rows fan out after a shuffle."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame

from wickline.session import get_parallelism

ROWS_PER_TASK = 200_000


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Hash-partition by `keys`, with enough partitions for a total of about `row_count` rows.

    Spark would size partitions by compressed bytes, ignoring how much a task then copies, sorts and aggregates.
    """
    return df.repartition(
        max(get_parallelism(df.sparkSession), ceil(row_count / ROWS_PER_TASK)), *keys
    )
