"""Exact Jaccard similarity self-join on token sets ordered by ascending document frequency.

Based on Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). Two sets that
meet the threshold must share a token in their *prefixes*, so only prefix tokens are indexed, one
*posting* each. Postings for the same token become candidate pairs if they pass the length and positional
filters. Each candidate is verified once: first by the suffix filter, then by an exact overlap count.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from wardhouse.operators.graphs import connected_components
from wardhouse.operators.joins import lookup_join
from wardhouse.operators.rows import union_all
from wardhouse.runtime import materialize

# Target number of postings per tile (salt bucket) when joining a token's posting list.
TILE_POSTINGS = 256

# While the average number of comparisons per posting exceeds this, compare against leaders first.
CROWDED = 16

_SUFFIX_PIVOTS = 16


@dataclass(frozen=True)
class PrefixJoin:
    """Similarity self-join of ``sets`` (doc_id, n_shingles, tokens) from `build_ordered_shingle_sets`."""

    sets: DataFrame
    threshold: Fraction

    def links(self) -> DataFrame:
        """Return all similar pairs (``left`` < ``right``, ``overlap``). n similar sets yield about n^2 / 2 pairs."""
        postings = self._unsettled(self._postings())
        return self._verified(self._all_pairs(postings)).where(
            col("overlap").isNotNull()
        )

    def components(self) -> DataFrame:
        """Return ``(doc_id, component)``, labelling each connected component by its minimum id, whose row is omitted.

        Pairs that are already connected are skipped, so a cluster of similar sets costs about one
        comparison per member. Each set is first compared with one *leader*, the set in which one of its
        prefix tokens appears earliest. Once that stops reducing the work, all remaining
        cross-component pairs are verified.
        """
        postings = self._postings()
        verified_dfs = []
        n_comparisons = math.inf
        while True:
            postings = self._unsettled(postings)
            prev_comparisons, (n_comparisons, n_postings) = (
                n_comparisons,
                postings.agg(F.sum("outsiders"), count("*")).first(),
            )
            is_final_round = (
                not n_postings
                or n_comparisons <= CROWDED * n_postings
                or n_comparisons > prev_comparisons / 2
            )
            pairs = (
                self._all_pairs(postings)
                if is_final_round
                else self._leader_pairs(postings)
            )
            if verified_dfs:
                pairs = pairs.join(
                    union_all(verified_dfs), ["left", "right"], "left_anti"
                )
            if not is_final_round:
                best_pair = F.max(struct("crowd", "left", "right")).alias("best")
                pairs = (
                    pairs.groupBy("doc_id")
                    .agg(best_pair)
                    .select("best.left", "best.right")
                    .distinct()
                )
            verified_dfs.append(materialize(self._verified(pairs), "pairs"))

            edges = (
                union_all(verified_dfs)
                .where(col("overlap").isNotNull())
                .selectExpr("left AS node", "right AS other")
            )
            components = connected_components(edges).withColumnRenamed("node", "doc_id")
            if is_final_round:
                return components
            labelled = postings.select("token", "doc_id", "size", "reach").join(
                components, "doc_id", "left"
            )
            postings = labelled.withColumn("component", coalesce("component", "doc_id"))

    def _postings(self) -> DataFrame:
        """Build the inverted index: one row per prefix ``token``, with the set's ``size`` and the position's ``reach``.

        Sets of sizes m and n meet threshold t if they share t / (1 + t) * (m + n) tokens. If this is their
        first shared token, the whole overlap must come from this position onward, which gives ``reach``,
        an upper bound on the other set's size.
        """
        numer, denom = self.threshold.as_integer_ratio()
        prefix_length = (
            F.size("tokens")
            - expr(f"(n_shingles * {numer} + {denom - 1}) div {denom}")
            + 1
        )
        prefixes = self.sets.select(
            "doc_id",
            col("n_shingles").alias("size"),
            F.size("tokens").cast("long").alias("shared"),
            posexplode(F.slice("tokens", 1, prefix_length.cast("int"))).alias(
                "position", "token"
            ),
        )
        max_match_size = expr(
            f"(shared - position) * {numer + denom} div {numer} - size"
        )
        return prefixes.select(
            "token",
            "doc_id",
            "size",
            max_match_size.alias("reach"),
            col("doc_id").alias("component"),
        )

    def _unsettled(self, postings: DataFrame) -> DataFrame:
        """Return the postings that could still connect two components, joined with per-token statistics.

        Adds ``crowd`` (posting count), ``main`` (the component with the most postings), ``outsiders``
        (the number of postings outside that component) and ``leader``.
        """
        slack = col("reach") / col("size")
        leader = struct(slack.alias("slack"), "doc_id", "size", "reach")
        component_stats = postings.groupBy("token", "component").agg(
            count("*").alias("members"),
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
            F.max(leader).alias("leader"),
        )
        token_stats = component_stats.groupBy("token").agg(
            F.sum("members").alias("crowd"),
            F.max(struct("members", "component"))["component"].alias("main"),
            (F.sum("members") - F.max("members")).alias("outsiders"),
            F.min("least_size").alias("least_size"),
            F.max("most_reach").alias("most_reach"),
            F.max("leader").alias("leader"),
        )
        with_stats = lookup_join(
            postings,
            materialize(token_stats.where(col("outsiders") > 0), "tokens"),
            "token",
            "inner",
        )
        within_bounds = with_stats.where(
            (col("least_size") <= col("reach")) & (col("size") <= col("most_reach"))
        )
        return materialize(within_bounds.drop("least_size", "most_reach"), "postings")

    def _leader_pairs(self, postings: DataFrame) -> DataFrame:
        leader = col("leader")
        candidates = postings.where(
            (col("doc_id") != leader["doc_id"]) & self._may_link(leader)
        )
        return candidates.select("doc_id", "crowd", *_ordered_pair_columns(leader))

    def _all_pairs(self, postings: DataFrame) -> DataFrame:
        """Return cross-component candidate pairs. Only postings outside ``main`` are replicated across tiles."""
        n_tiles = ceil(col("crowd") / TILE_POSTINGS)
        salted = postings.withColumn("tile", pmod(xxhash64("doc_id"), n_tiles))
        replicated = postings.where(col("component") != col("main")).select(
            "token",
            explode(sequence(lit(0), n_tiles - 1)).alias("tile"),
            struct("doc_id", "size", "reach", "component").alias("outsider"),
        )
        other = col("outsider")
        component = col("component")
        is_canonical_order = (component == col("main")) | (
            component < other["component"]
        )
        candidates = salted.join(replicated, ["token", "tile"]).where(
            is_canonical_order & self._may_link(other)
        )
        return candidates.select(*_ordered_pair_columns(other)).distinct()

    def _may_link(self, other: Column) -> Column:
        """Check whether a posting and ``other``, a posting of the same token, pass the length and positional filters."""
        numer, denom = self.threshold.as_integer_ratio()
        size = col("size")
        passes_length_filter = (
            least(size, other["size"]) * denom >= greatest(size, other["size"]) * numer
        )
        return (
            passes_length_filter
            & (other["size"] <= col("reach"))
            & (size <= other["reach"])
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return ``(left, right, overlap)`` for distinct pairs. The overlap is null for pairs below the threshold."""
        numer, denom = self.threshold.as_integer_ratio()
        pairs = with_sets = materialize(pairs, "candidates")
        for side in ("left", "right"):
            sets = self.sets.selectExpr(
                f"doc_id AS {side}",
                f"n_shingles AS {side}_size",
                f"tokens AS {side}_tokens",
            )
            with_sets = lookup_join(with_sets, sets, side, "inner", keys_like=pairs)
        min_overlap = expr(
            f"((left_size + right_size) * {numer} + {numer + denom - 1}) div {numer + denom}"
        )
        overlap = arrow_udf(_count_overlaps, "long")(
            "left_tokens", "right_tokens", min_overlap
        )
        return with_sets.select("left", "right", overlap.alias("overlap"))


def _ordered_pair_columns(other: Column) -> tuple[Column, Column]:
    return least("doc_id", other["doc_id"]).alias("left"), greatest(
        "doc_id", other["doc_id"]
    ).alias("right")


def _count_overlaps(lefts: pa.Array, rights: pa.Array, needed: pa.Array) -> pa.Array:
    rows = zip(lefts, rights, needed.to_pylist())
    return pa.array(
        [
            overlap(x.values.to_numpy(), y.values.to_numpy(), min_overlap)
            for x, y, min_overlap in rows
        ],
        pa.int64(),
    )


def overlap(first: np.ndarray, second: np.ndarray, needed: int) -> int | None:
    """Return the intersection size of two sorted sets, or None if it is below ``needed``.

    The suffix filter partitions both sets at pivots taken from the suffix of ``first``. Each partition's
    overlap is bounded by its shorter side, so a few binary searches are often enough to prune the pair.
    """
    pivots = first[-needed :: needed // _SUFFIX_PIVOTS + 1]
    partition_sizes = [
        np.diff(values.searchsorted(pivots), prepend=0, append=len(values))
        for values in (first, second)
    ]
    if np.minimum(*partition_sizes).sum() < needed:
        return None
    intersection_size = int(
        np.count_nonzero(second.take(second.searchsorted(first), mode="clip") == first)
    )
    return intersection_size if intersection_size >= needed else None
