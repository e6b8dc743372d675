"""Connected components of a graph represented as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from rollbook.operators.joins import lookup_join
from rollbook.workspace import spill


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``node`` and ``root`` for each non-root node of a two-column edge list.

    ``root`` is the smallest node in the component. Edges are rewired until each component is a star, using the
    large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    This converges in few iterations even on long chains, and uses only aggregations and joins, so the neighbors
    of a high-degree node are never collected in a single task.
    """
    # Write each iteration to a table. A checkpoint would preserve Spark's size estimate, which each self-join squares.
    edges = spill(_orient_edges(edge_list), "links")
    while not _is_star_forest(edges):
        edges = spill(_small_star(_large_star(edges)), "links")
    return edges


def _orient_edges(edge_list: DataFrame) -> DataFrame:
    """Direct each edge from its larger ``node`` to its smaller ``root``, dropping self-loops and duplicates."""
    edges = edge_list.toDF("a", "b").where("a != b")
    return edges.selectExpr("greatest(a, b) AS node", "least(a, b) AS root").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``root`` with that root's minimum neighbor, if it has a smaller one."""
    min_neighbors = edges.groupBy("node").agg(F.min("root")).toDF("root", "least")
    return lookup_join(edges, min_neighbors, ["root"], "left").selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbors to its minimum neighbor."""
    min_neighbors = edges.groupBy("node").agg(F.min("root").alias("least"))
    return _orient_edges(
        lookup_join(edges, min_neighbors, ["node"])
        .select("root", "least")
        .union(min_neighbors)
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, points)")
    degrees = endpoints.groupBy("id").agg(
        F.max("points").alias("points"), count("*").alias("links")
    )
    return degrees.where("points AND links > 1").isEmpty()
