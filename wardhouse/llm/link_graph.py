"""Personalised PageRank implemented with iterative joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from wardhouse.operators.joins import lookup_join
from wardhouse.runtime import materialize

# Approximate number of edges per salt bucket. Salting spreads a high-degree node across tasks to avoid join skew.
BUNDLE_EDGES = 10_000
_CHECKPOINT_INTERVAL = 5


def personalised_pagerank(
    edges: DataFrame, seeds: DataFrame, damping: float, steps: int
) -> DataFrame:
    """Compute ``(node, score)`` from deduplicated ``edges`` (node, next, weight) and ``seeds`` (node, mass).

    Each seed retains ``1 - damping`` of its mass. In each iteration, every node distributes ``damping`` of its
    score over its outgoing edges in proportion to their weights. Mass at dangling nodes is not redistributed
    to the seeds. This scales all scores uniformly and keeps them independent of unrelated parts of the graph.
    """
    degrees = edges.groupBy("node").agg(
        F.sum("weight").alias("total"), ceil(count("*") / BUNDLE_EDGES).alias("bundles")
    )
    degrees = materialize(degrees, "degrees")
    transitions = lookup_join(edges, degrees, "node", "inner").select(
        "node",
        pmod(xxhash64("next"), col("bundles")).alias("bundle"),
        "next",
        (damping * col("weight") / col("total")).alias("share"),
    )
    transitions = materialize(transitions, "edges")

    def sum_scores(left: DataFrame, right: DataFrame) -> DataFrame:
        combined = left.unionByName(right, allowMissingColumns=True)
        return combined.groupBy("node").agg(
            F.sum("score").alias("score"), F.max("bundles").alias("bundles")
        )

    seed_scores = seeds.select("node", ((1 - damping) * col("mass")).alias("score"))
    scores = restart_scores = materialize(
        sum_scores(seed_scores, degrees.drop("total")), "seeds"
    )
    for step in range(1, steps + 1):
        active = scores.where((col("score") > 0) & (col("bundles") > 0))
        salted = active.select(
            "node",
            "score",
            explode(sequence(lit(0), col("bundles") - 1)).alias("bundle"),
        )
        contributions = salted.join(transitions, ["node", "bundle"])
        scores = sum_scores(
            contributions.selectExpr("next AS node", "score * share AS score"),
            restart_scores,
        )
        if step % _CHECKPOINT_INTERVAL == 0 and step < steps:
            scores = materialize(scores, "scores")
    return scores.where(col("score") > 0).drop("bundles")
