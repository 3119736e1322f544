"""Graph algorithms implemented as iterative joins. The iteration count is logarithmic in the path length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from wardhouse.operators.joins import lookup_join
from wardhouse.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for undirected ``(node, other)`` edges, labelling components by minimum node.

    The minimum node itself is omitted, as are isolated nodes. Edges are rewired until every
    component is a star, using the alternating large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), which never increase the edge count.
    """
    edges = materialize(_canonicalize_edges(edges), "edges")
    while not _is_star_forest(edges):
        edges = materialize(
            _small_star(materialize(_large_star(edges), "edges")), "edges"
        )
    return edges.withColumnRenamed("other", "component")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Direct each edge from its larger node to its smaller one, dropping self-loops and duplicates."""
    directed = edges.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )
    return directed.where(col("node") != col("other")).distinct()


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its target's minimum neighbour, if the target has a smaller neighbour."""
    joined = lookup_join(
        edges, _get_min_neighbours(edges).withColumnRenamed("node", "other"), "other"
    )
    return joined.select("node", coalesce("least", "other").alias("other")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    source_node = when(col("other") == col("least"), col("node")).otherwise(
        col("other")
    )
    joined = lookup_join(edges, _get_min_neighbours(edges), "node")
    return joined.select(
        source_node.alias("node"), col("least").alias("other")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(posexplode(array("node", "other")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("edges"), bool_or(col("end") == 0).alias("points")
    )
    return degrees.where(col("points") & (col("edges") > 1)).isEmpty()


def find_reachable_nodes(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``start_nodes`` and every ``node`` reachable from them along acyclic ``(node, next)`` edges.

    Each node must have at most one outgoing edge. Uses pointer jumping: every iteration doubles
    the distance that the edges span.
    """
    reachable = start_nodes
    edges = materialize(edges, "links")
    while not edges.isEmpty():
        successors = edges.join(reachable, "node", "left_semi").select(
            col("next").alias("node")
        )
        reachable = materialize(reachable.union(successors).distinct(), "reached")
        second_hop = edges.select(
            col("node").alias("next"), col("next").alias("after_next")
        )
        two_hop = lookup_join(edges, second_hop, "next", "inner").select(
            "node", col("after_next").alias("next")
        )
        edges = materialize(two_hop, "links")
    return reachable
