"""Helpers for evaluating a parsing expression exactly once per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_parsed(df: DataFrame, output_col: str, parse_expr: Column) -> DataFrame:
    """Add a column that is evaluated exactly once per row.

    Catalyst pushes filters through a projection by inlining its expressions, which would repeat the parsing for every
    predicate on the result. Exploding a single-element array adds a generator, which blocks that pushdown.
    """
    return df.withColumn(output_col, explode(array(parse_expr)))
