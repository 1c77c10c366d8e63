"""Connected components of a graph represented as an edge DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from lastro.operators.keyed import lookup
from lastro.session import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its component's minimum node, given edges (node, root) with root < node.

    The minimum node itself has no output row. Alternating large-star and small-star steps
    (Kiveris et al., 2014) converge in few iterations even for long chains and never add edges. No
    step collects a node's neighbours, so a high-degree node's edges stay distributed across tasks.
    """
    while True:
        edges = saved(edges.distinct())
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbour."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (vertex, is_higher)"
    )
    degrees = endpoints.groupBy("vertex").agg(
        count("*").alias("n"), F.max("is_higher").alias("leaf")
    )
    return not degrees.filter("leaf AND n > 1").count()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    return lookup(edges, min_neighbours, ["root"]).selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    return lookup(edges, min_neighbours, ["node"]).selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )
