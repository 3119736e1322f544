"""Cluster near-duplicate documents by the Jaccard similarity of their word n-grams.

Each document is represented by its set of five-word shingles, split on ASCII whitespace with ASCII letters
lower-cased. A shorter text is a single shingle. Two documents are *linked* when the Jaccard similarity of
their sets meets the threshold. There are no false negatives. Shingles are compared by hash, so for a pair
of thousand-word documents a collision overcounts the overlap by one with probability about 1e-11.

Documents with identical sets form an equivalence *class*, and only the lowest id in each class is joined.

Text that is null or has no words has an empty set and is never linked. Rows that share an id are treated
as one document, using their maximum text. Rows with a null id are ignored. Texts are never truncated.
Empty input returns no rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    max_by,
    struct,
    to_json,
)

from wardhouse.llm.expressions import null_to_empty
from wardhouse.llm.prefix_join import PrefixJoin
from wardhouse.llm.shingles import build_ordered_shingle_sets
from wardhouse.operators.joins import lookup_join
from wardhouse.runtime import materialize

# Broadcast up to this many duplicate document ids to avoid shuffling the texts.
BROADCAST_IDS = 4_000_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size in words, and the minimum Jaccard similarity for linking two documents."""

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be above 0 and at most 1"
            )


class NearDuplicateFinder:
    """Runs a similarity self-join on ``docs`` (integer doc_id, text). Other columns are ignored."""

    def __init__(self, docs: DataFrame, config: SimilarityConfig = SimilarityConfig()):
        threshold = Fraction(config.threshold).limit_denominator(10_000)
        shingle_sets = materialize(
            build_ordered_shingle_sets(docs, config.shingle_words, threshold), "sets"
        )
        by_digest = shingle_sets.where(col("digest").isNotNull()).groupBy("digest")
        classes = by_digest.agg(
            F.min("doc_id").alias("class_id"), count("*").alias("members")
        )
        duplicate_classes = materialize(
            classes.where(col("members") > 1).drop("members"), "classes"
        )

        def with_class_id(df: DataFrame) -> DataFrame:
            joined = lookup_join(
                df.where(col("digest").isNotNull()), duplicate_classes, "digest"
            )
            combined = joined.unionByName(
                df.where(col("digest").isNull()), allowMissingColumns=True
            )
            return combined.withColumn("class_id", coalesce("class_id", "doc_id")).drop(
                "digest"
            )

        self._members = with_class_id(shingle_sets.drop("tokens"))
        representatives = with_class_id(
            shingle_sets.where(col("tokens").isNotNull())
        ).where(col("doc_id") == col("class_id"))
        self._join = PrefixJoin(
            materialize(
                representatives.select("doc_id", "n_shingles", "tokens"), "sets"
            ),
            threshold,
        )

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id``, ``class_id`` and ``n_rows`` for each document.

        ``component_id`` is the lowest id in the document's connected component, which may be its own.
        ``n_rows`` is the document's number of input rows.
        """
        with_components = lookup_join(
            self._members,
            self._join.components().toDF("class_id", "component"),
            "class_id",
        )
        component_id = coalesce("component", "class_id").alias("component_id")
        return with_components.select(
            "doc_id", "n_shingles", component_id, "class_id", "n_rows"
        )

    def links(self) -> DataFrame:
        """Return all linked pairs of class ids, ``left`` < ``right``, with their shared shingle count (``overlap``)."""
        return self._join.links()


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping one row with the lowest id per connected component.

    All columns are unchanged. Rows with a null id are also kept.
    """
    is_canonical = col("doc_id") == col("component_id")
    groups = NearDuplicateFinder(docs, config).groups()
    duplicate_ids = materialize(
        groups.where(~is_canonical | (col("n_rows") > 1)).select(
            "doc_id", is_canonical.alias("stays")
        ),
        "ids",
    )
    n_ids, n_repeated_canonical = duplicate_ids.agg(
        count("*"), count_if("stays")
    ).first()
    duplicate_ids = (
        broadcast(duplicate_ids) if n_ids <= BROADCAST_IDS else duplicate_ids
    )

    rows = docs.select("doc_id", struct("*").alias("row"))
    deduped = rows.join(duplicate_ids, "doc_id", "left_anti")
    if n_repeated_canonical:
        max_row = max_by("row", struct(null_to_empty("row.text"), to_json("row")))
        deduped = deduped.union(
            rows.join(duplicate_ids.where("stays"), "doc_id", "left_semi")
            .groupBy("doc_id")
            .agg(max_row)
        )
    return deduped.select("row.*")
