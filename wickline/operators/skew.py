"""Salted aggregations and lookup joins for skewed keys.

Each row gets a salt from a column that varies within its key. A key's aggregates or lookup rows are then replicated
only for the salts it actually uses, so a hot key is spread across all tasks while a rare key costs one row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, explode, lit, pmod

from wickline.functions.columns import ColumnOrName
from wickline.session import get_parallelism

SALT = "_salt"


def salt_column(spark: SparkSession, spread_by: ColumnOrName) -> Column:
    """Hash `spread_by` to a salt in [0, parallelism). The salt is deterministic, so task retries reproduce it."""
    return pmod(F.hash(spread_by), lit(get_parallelism(spark)))


def with_group_aggregates(
    rows: DataFrame, key: str, spread_by: ColumnOrName, **aggregates: Column
) -> DataFrame:
    """Add per-key aggregates to each row, like a window function but without shuffling a whole key to one task.

    Rows with a null key are dropped. `rows` is read twice.
    """
    salted_df = rows.withColumn(SALT, salt_column(rows.sparkSession, spread_by))
    aggregated_df = salted_df.groupBy(key).agg(
        collect_set(SALT).alias(SALT),
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return salted_df.join(
        aggregated_df.withColumn(SALT, explode(SALT)), [key, SALT]
    ).drop(SALT)


def salted_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: ColumnOrName,
    how: str = "left",
) -> DataFrame:
    """Join on a salted key to a lookup table with few rows per key. Reads `key` and `spread_by` from `rows` twice."""
    salted_df = rows.withColumn(SALT, salt_column(rows.sparkSession, spread_by))
    salts_by_key = salted_df.groupBy(key).agg(collect_set(SALT).alias(SALT))
    return salted_df.join(
        lookup_df.join(salts_by_key, key).withColumn(SALT, explode(SALT)),
        [key, SALT],
        how,
    ).drop(SALT)
