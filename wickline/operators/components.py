"""Connected components by hooking and shortcutting (Liu and Tarjan, SOSA 2019).

A node's parent is its smallest neighbour, if that is smaller than the node. Each iteration redirects parent edges
to the grandparent and all other edges to their endpoints' parents, halving path lengths. No iteration adds edges or
collects a node's adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    when,
)

from wickline.operators.skew import SALT, salt_column
from wickline.storage.scratch import materialize


def component_roots(edges: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node in a two-column edge list; a component's root is its smallest node."""
    while True:
        src, dst = edges.columns
        edges = edges.select(
            greatest(src, dst).alias("node"), least(src, dst).alias("root")
        )
        edges = materialize(
            edges.filter(col("node") != col("root")).distinct(), "links"
        )
        parents = materialize(_parents_of_inner_nodes(edges), "parents")
        if parents.isEmpty():
            return edges
        with_parents = _with_parent(
            _with_parent(edges, parents, "node", "root"), parents, "root", "node"
        )
        is_parent_edge = coalesce(col("node_parent") == col("root"), lit(True))
        node = when(is_parent_edge, col("node")).otherwise(col("node_parent"))
        edges = with_parents.select(
            node.alias("node"), coalesce("root_parent", "root").alias("root")
        )


def _parents_of_inner_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes with a parent and degree > 1, replicated per neighbour salt. Empty once all components are stars."""
    salts = collect_set(salt_column(edges.sparkSession, "root")).alias(SALT)
    nodes = edges.union(edges.select("root", "node")).groupBy("node")
    nodes = nodes.agg(count("*").alias("degree"), F.min("root").alias("parent"), salts)
    inner_nodes = nodes.filter((col("parent") < col("node")) & (col("degree") > 1))
    return inner_nodes.select("node", explode(SALT).alias(SALT), "parent")


def _with_parent(
    edges: DataFrame, parents: DataFrame, endpoint: str, other_endpoint: str
) -> DataFrame:
    salted = edges.withColumn(SALT, salt_column(edges.sparkSession, other_endpoint))
    return salted.join(
        parents.toDF(endpoint, SALT, f"{endpoint}_parent"), [endpoint, SALT], "left"
    )
