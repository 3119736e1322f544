"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.building import values
from tests.llm.corpus import (
    documents,
    ascii_lower,
    generate_words,
    create_numbered_docs,
    split_on_whitespace,
    with_conflicting_columns,
)
from wardhouse.llm import near_duplicates, prefix_join
from wardhouse.llm.near_duplicates import (
    NearDuplicateFinder,
    SimilarityConfig,
    drop_near_duplicates,
)
from wardhouse.llm.shingles import build_ordered_shingle_sets


@given(
    st.sets(st.integers(0, 90), min_size=1),
    st.sets(st.integers(0, 90), min_size=1),
    st.integers(1, 20),
)
def test_suffix_filter_has_no_false_negatives(left, right, min_overlap):
    expected_overlap = len(left & right)
    actual = prefix_join.overlap(
        np.array(sorted(left)), np.array(sorted(right)), min_overlap
    )
    assert actual == (expected_overlap if expected_overlap >= min_overlap else None)


def shingles(text, shingle_size):
    words = split_on_whitespace(ascii_lower(text))
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, 1))
    } - {()}


def brute_force_similar_pairs(shingle_sets, threshold):
    pairs = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(range(len(shingle_sets)), 2)
    )
    return [
        (a, b, overlap)
        for a, b, overlap in pairs
        if overlap
        and overlap
        >= threshold * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]


def brute_force_components(num_nodes, edges):
    components = {node: {node} for node in range(num_nodes)}
    for a, b, _ in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return [min(components[node]) for node in range(num_nodes)]


def generate_near_duplicates(rng: random.Random) -> list[str | None]:
    """Generate texts by repeatedly mutating earlier ones, so many pairs fall near the similarity threshold."""
    word_lists = [generate_words(length, seed=length) for length in (8, 30, 60, 100)]
    for _ in range(250):
        words = list(rng.choice([word_lists[3], rng.choice(word_lists)]))
        for _ in range(rng.randrange(3)):
            start = rng.randrange(len(words) + 1)
            words[start : start + rng.randrange(3)] = rng.choices(
                "abcdefg", k=rng.randrange(3)
            )
        word_lists.append(words)
    rng.shuffle(word_lists)
    return [
        *map(" ".join, word_lists),
        None,
        "",
        " ",
        "One two",
        "one\tTWO",
        "one two three",
        "É",
        "é",
        "a " * 9,
        "a " * 5,
    ]


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(2, Fraction(1, 2))],
    ids=["default", "loose"],
)
def test_edges_and_components_match_brute_force(spark, monkeypatch, similarity):
    monkeypatch.setattr(prefix_join, "TILE_POSTINGS", 8)
    monkeypatch.setattr(prefix_join, "CROWDED", 4)
    texts = generate_near_duplicates(random.Random(similarity.shingle_words))
    shingle_sets = [shingles(text, similarity.shingle_words) for text in texts]
    edges = brute_force_similar_pairs(shingle_sets, similarity.threshold)
    class_ids = [
        shingle_sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]

    finder = NearDuplicateFinder(create_numbered_docs(spark, texts), similarity)
    groups = values(finder.groups(), "doc_id", "n_shingles", "component_id", "class_id")
    assert groups == list(
        zip(
            range(len(shingle_sets)),
            map(len, shingle_sets),
            brute_force_components(len(shingle_sets), edges),
            class_ids,
        )
    )
    assert values(finder.links()) == [
        (a, b, overlap)
        for a, b, overlap in edges
        if (class_ids[a], class_ids[b]) == (a, b)
    ]


def test_large_cluster_verifies_linear_number_of_pairs(spark, monkeypatch):
    words = generate_words(300, seed=1)
    pair_counts = []
    original_verify = prefix_join.PrefixJoin._verified

    def count_and_verify(join, pairs_df):
        pair_counts.append(pairs_df.count())
        return original_verify(join, pairs_df)

    monkeypatch.setattr(prefix_join.PrefixJoin, "_verified", count_and_verify)
    texts = [
        " ".join([*words[: doc_id % 300], f"own{doc_id}", *words[doc_id % 300 :]])
        for doc_id in range(1_000)
    ]
    assert values(
        NearDuplicateFinder(create_numbered_docs(spark, texts))
        .groups()
        .select("component_id")
        .distinct()
    ) == [(0,)]
    assert sum(pair_counts) < 3 * len(texts)


@pytest.mark.parametrize("broadcast_ids", [0, 100])
def test_deduplication_keeps_one_row_per_group_and_preserves_columns(
    spark, monkeypatch, broadcast_ids
):
    monkeypatch.setattr(near_duplicates, "BROADCAST_IDS", broadcast_ids)
    long_text = " ".join(generate_words(50_000, seed=1))
    words = generate_words(14, seed=2)
    expected_rows = [
        (None, "same"),
        (None, "same"),
        (1, "same"),
        (3, None),
        (4, None),
        (5, "y"),
    ]
    expected_rows += [(6, long_text), (8, " ".join(words))]
    # The last row shares 8 of document 8's 10 shingles, so its similarity is exactly at the threshold.
    duplicate_rows = [
        (1, "same"),
        (2, "SAME"),
        (5, "x"),
        (7, f"{long_text} more"),
        (9, " ".join(words[:12])),
    ]
    docs = with_conflicting_columns(documents(spark, *duplicate_rows, *expected_rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert (
        deduplicated_df.columns == docs.columns
        and values(deduplicated_df, "doc_id", "text") == expected_rows
    )


@pytest.mark.parametrize(
    "chunk_bytes", [1_000, 1 << 20], ids=["merged beforehand", "merged in its chunk"]
)
def test_rows_with_skewed_id_merge_into_one_document(spark, monkeypatch, chunk_bytes):
    monkeypatch.setattr("wardhouse.llm.shingles.CHUNK_BYTES", chunk_bytes)
    skewed_rows = [(7, f"draft {i:03}") for i in range(300)]
    docs = documents(
        spark, *skewed_rows, (7, None), (8, "Draft 299"), (9, "draft 000")
    ).repartition(5)
    merged_doc, duplicate_doc, distinct_doc = values(
        build_ordered_shingle_sets(docs, 5, Fraction(4, 5)),
        "doc_id",
        "n_rows",
        "digest",
    )
    assert [merged_doc[:2], duplicate_doc[:2], distinct_doc[:2]] == [
        (7, 301),
        (8, 1),
        (9, 1),
    ]
    assert merged_doc[2] == duplicate_doc[2] != distinct_doc[2]


def test_empty_table(spark):
    assert NearDuplicateFinder(documents(spark)).groups().collect() == []
