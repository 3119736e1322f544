"""Detect licence texts in documents by k-gram diagonal voting, using only built-in Spark functions.

Each word k-gram in a document is joined to its occurrences in the templates. The hits (votes) from a copy
of a template fall on one *diagonal*, the document position minus the template offset. Each inserted or
deleted word shifts the remaining votes to an adjacent diagonal. Only the votes are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    exists,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from wardhouse.llm.expressions import (
    NOT_ALPHANUMERIC,
    ascii_lower,
    evaluate_once,
    typed_literal,
    null_to_empty,
    split_words,
)
from wardhouse.llm.license_templates import TEMPLATES, LicenseTemplate

# Broadcast the templates if their total word count is within this limit. Otherwise the k-grams are shuffled.
BROADCAST_WORDS = 1_000_000

_TEMPLATES_SCHEMA = (
    "array<struct<name:string,label:string,words:array<string>,min_score:double>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    gram_words: int = 3,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the licence ``matches`` for each row of ``docs`` (doc_id, text).

    Words are runs of letters and digits, with ASCII letters lower-cased. Each match has zero-based ``start``
    and ``end`` word offsets (end exclusive), the template's ``name`` and ``label``, and a ``score``: the number
    of words matched in order, divided by the template length or the span length, whichever is greater.
    Matches are sorted and may overlap, except with a higher-scoring match of another template in the same
    family. A template shorter than ``gram_words`` is treated as a single k-gram.

    Null text is treated as empty and has no matches. Duplicate rows and rows with a shared or null id are
    each scanned on their own text, without truncation. Other columns are ignored. Empty input returns no rows.
    """
    spelled = [_tokenize_template(template) for template in templates]
    if not spelled or not all(entry["words"] for entry in spelled):
        raise ValueError("There must be templates, and each must have a word")
    if len({template.name for template in templates}) < len(templates):
        raise ValueError("Templates must have different names")
    gram_sizes = sorted({min(len(entry["words"]), gram_words) for entry in spelled})
    should_broadcast = sum(len(entry["words"]) for entry in spelled) <= BROADCAST_WORDS
    index = _template_grams(docs.sparkSession, spelled, gram_words).hint(
        "broadcast" if should_broadcast else "merge"
    )

    doc_key = struct("doc_id", xxhash64("text").alias("text_hash")).alias("document")
    tokenized = docs.select(
        doc_key,
        split_words(ascii_lower(null_to_empty("text")), NOT_ALPHANUMERIC).alias(
            "words"
        ),
    )
    spans = _verified(
        _merge_diagonals(_document_grams(tokenized, gram_sizes).join(index, "hash"))
    )
    best_matches = evaluate_once(
        sort_array(collect_list("match")),
        lambda matches: _best_matches_per_family(matches, templates),
    )
    doc_matches = spans.groupBy("document").agg(best_matches.alias("matches"))
    word_counts = tokenized.select(
        "document", F.size("words").cast("long").alias("n_words")
    )
    return word_counts.join(doc_matches, "document", "left").select(
        "document.doc_id", "n_words", coalesce("matches", array()).alias("matches")
    )


def _best_matches_per_family(
    matches: Column, templates: Sequence[LicenseTemplate]
) -> Column:
    """Drop matches that overlap a higher-scoring match of another template in the same family."""
    families = typed_literal(
        {template.name: template.family for template in templates}, "map<string,string>"
    )

    def get_family(match: Column) -> Column:
        return try_element_at(families, match["name"])

    def supersedes(other: Column, match: Column) -> Column:
        overlaps = (other["start"] < match["end"]) & (match["start"] < other["end"])
        is_related = (other["name"] != match["name"]) & get_family(other).eqNullSafe(
            get_family(match)
        )
        return overlaps & (other["score"] > match["score"]) & is_related

    def should_keep(match: Column) -> Column:
        return (
            (match["score"] == 1)
            | get_family(match).isNull()
            | ~exists(matches, lambda other: supersedes(other, match))
        )

    return F.filter(matches, should_keep)


def _tokenize_template(template: LicenseTemplate) -> dict:
    words = re.findall(
        f"[^{NOT_ALPHANUMERIC}]+", template.text.encode().lower().decode()
    )
    return {
        "name": template.name,
        "label": template.label,
        "words": words,
        "min_score": template.min_score,
    }


def _template_grams(
    spark: SparkSession, spelled: list[dict], gram_words: int
) -> DataFrame:
    """Return one row per template k-gram, with its ``hash``, ``template``, ``offset`` and ``expected`` words."""
    templates = spark.range(1, numPartitions=1).select(
        inline(typed_literal(spelled, _TEMPLATES_SCHEMA))
    )
    gram_size = least(F.size("words"), lit(gram_words))
    grams = transform(
        sequence(lit(1), F.size("words") - gram_size + 1),
        lambda i: F.slice("words", i, gram_size),
    )
    template = struct(
        "name", "label", F.size("words").alias("length"), "min_score"
    ).alias("template")
    exploded = templates.select(template, posexplode(grams).alias("offset", "expected"))
    return exploded.withColumn("hash", xxhash64("expected"))


def _document_grams(tokenized: DataFrame, gram_sizes: Sequence[int]) -> DataFrame:
    """Return the ``hash`` and word window (``seen``) for each document position (``place``) and k-gram size."""
    names = [f"word_{i}" for i in range(max(gram_sizes))]
    shifted = (
        F.slice("words", i + 1, F.size("words")).alias(name)
        for i, name in enumerate(names)
    )
    windows = tokenized.select(
        "document", posexplode(arrays_zip(*shifted)).alias("place", "window")
    )
    words = [col("window")[name] for name in names]
    # Hashing the words as separate columns equals hashing their array, and each size extends the previous hash.
    hashes = (
        when(words[size - 1].isNotNull(), xxhash64(*words[:size]))
        for size in gram_sizes
    )
    hashed = windows.select("*", explode(array(*hashes)).alias("hash"))
    return hashed.select("document", "place", "hash", array(*words).alias("seen"))


def _merge_diagonals(votes: DataFrame) -> DataFrame:
    """Keep the diagonals whose vote count is a local maximum, merging in the ``votes`` of their neighbours.

    The neighbourhood is sized by the number of words allowed to differ, so an exact phrase has no neighbours
    and consecutive copies are not merged. A diagonal has at most one vote per template word.
    """
    diagonals = votes.groupBy(
        "document", "template", (col("place") - col("offset")).alias("diagonal")
    ).agg(collect_set(struct("place", "offset", "seen", "expected")).alias("votes"))
    max_shift = floor((1 - col("template.min_score")) * col("template.length"))
    window = (
        Window.partitionBy("document", "template")
        .orderBy(col("diagonal") / (max_shift + 0.5))
        .rangeBetween(-1, 1)
    )
    rank_key = struct(
        F.size("votes").alias("votes"), (-col("diagonal")).alias("earliness")
    )
    merged = diagonals.select(
        "document",
        "template",
        (rank_key == F.max(rank_key).over(window)).alias("is_peak"),
        flatten(collect_list("votes").over(window)).alias("votes"),
    )
    return merged.where("is_peak")


def _verified(candidates: DataFrame) -> DataFrame:
    """Verify hash hits against the actual words, chain the matching words, and keep spans that reach ``min_score``."""

    def get_matching_pairs(vote: Column) -> Column:
        def match_word(word: Column, i: Column) -> Column:
            positions = struct(
                (vote["place"] + i).alias("place"), (vote["offset"] + i).alias("offset")
            )
            return when(word == vote["seen"][i], positions)

        return array_compact(transform(vote["expected"], match_word))

    length = col("template.length")
    min_score = col("template.min_score")
    pairs = sort_array(array_distinct(flatten(transform("votes", get_matching_pairs))))
    prefiltered = candidates.withColumn("pairs", pairs).where(
        F.size("pairs") / length >= min_score
    )
    chained = prefiltered.select(
        "document", "template", inline(array(_longest_chain(col("pairs"))))
    )
    end = col("place") + 1
    score = col("agreeing") / greatest(length, end - col("start"))
    match = struct(
        "start",
        end.alias("end"),
        "template.name",
        "template.label",
        score.alias("score"),
    )
    return chained.where(score >= min_score).select("document", match.alias("match"))


def _longest_chain(pairs: Column) -> Column:
    """Find the longest chain of ``(place, offset)`` pairs increasing in both fields, breaking ties by latest start."""

    def extend(chains: Column, pair: Column) -> Column:
        predecessors = F.filter(
            chains,
            lambda chain: (chain["place"] < pair["place"])
            & (chain["offset"] < pair["offset"]),
        )
        extended = transform(
            array(array_max(predecessors)),
            lambda best: struct(
                coalesce(best["agreeing"] + 1, lit(1)).alias("agreeing"),
                coalesce(best["start"], pair["place"]).alias("start"),
                pair["place"].alias("place"),
                pair["offset"].alias("offset"),
            ),
        )
        return concat(chains, extended)

    initial_chains = array().cast(
        "array<struct<agreeing:int,start:int,place:int,offset:int>>"
    )
    return aggregate(pairs, initial_chains, extend, array_max)
