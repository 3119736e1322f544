"""Tests for benchmark contamination detection, checked against a brute-force search."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.building import create_df, values
from tests.llm.corpus import (
    documents,
    generate_words,
    create_numbered_docs,
    extract_normalized_words,
    with_conflicting_columns,
)
from wardhouse.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    find_contamination,
)
from wardhouse.llm.wu_manber import PatternTable

BENCHMARK_SCHEMA = "item_id long, text string"
PASSAGE = generate_words(20, seed=1)


@given(st.integers(1, 6), st.integers(0, 1_000), st.integers(0, 900))
def test_pattern_search_finds_all_occurrences(width, seed, length):
    rng = np.random.default_rng(seed)
    text = rng.integers(3, size=length)
    patterns = np.unique(rng.integers(3, size=(8, width)), axis=0)
    pattern_indices = {tuple(pattern): index for index, pattern in enumerate(patterns)}
    windows = {start: tuple(text[start : start + width]) for start in range(length)}
    expected = [
        (start, pattern_indices[window])
        for start, window in windows.items()
        if window in pattern_indices
    ]
    assert sorted(zip(*PatternTable(patterns).search(text))) == expected


def brute_force_contamination(text, items):
    words = extract_normalized_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = extract_normalized_words(item_text)
        ngram_size = min(len(item_words), 13)
        ngrams = (
            [
                item_words[i : i + ngram_size]
                for i in range(len(item_words) - ngram_size + 1)
            ]
            if item_words
            else []
        )
        for start in range(len(words)):
            if words[start : start + ngram_size] in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, matched_ids - {None})),
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


@pytest.mark.parametrize("part_bytes", [1 << 20, 200], ids=["at once", "in parts"])
def test_find_contamination_matches_brute_force(spark, part_bytes):
    rng = random.Random(3)
    items = [(10, " ".join(PASSAGE)), (9, " ".join(PASSAGE[5:]).upper())]
    items += [(9, "É b"), (None, "b b b a"), (4, None), (5, "?")]
    texts = [
        None,
        "",
        " ".join(PASSAGE[:7]),
        " ".join(PASSAGE[7:]),
        ", ".join(PASSAGE[:12]),
        "\n".join(PASSAGE * 2),
    ]
    texts += [
        " ".join(rng.choices(["a", "B", "É", "é", "-", *PASSAGE[:2]], k=60))
        for _ in range(30)
    ]
    result_df = find_contamination(
        create_numbered_docs(spark, texts),
        create_df(spark, BENCHMARK_SCHEMA, *items * 2),
        ContaminationConfig(part_bytes=part_bytes),
    )
    actual = values(result_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated")
    assert actual == [
        (doc_id, *brute_force_contamination(text, items))
        for doc_id, text in enumerate(texts)
    ]


def test_threshold_is_inclusive_and_long_texts_are_fully_scanned(spark):
    texts = [
        " ".join(["x"] * padding_length + PASSAGE[:13])
        for padding_length in (247, 248, 300_000)
    ]
    result_df = find_contamination(
        create_numbered_docs(spark, texts),
        create_df(spark, BENCHMARK_SCHEMA, (1, " ".join(PASSAGE))),
    )
    assert values(result_df, "doc_id", "spans", "contaminated") == [
        (0, [(247, 260)], True),
        (1, [(248, 261)], False),
        (2, [(300_000, 300_013)], False),
    ]


def test_drop_contaminated_preserves_nulls_duplicates_and_columns(spark):
    clean_rows = [(None, None), (1, "harmless"), (1, "harmless")]
    docs = with_conflicting_columns(
        documents(spark, *clean_rows, (1, " ".join(PASSAGE)))
    )
    result_df = drop_contaminated(
        docs, create_df(spark, BENCHMARK_SCHEMA, (1, " ".join(PASSAGE)))
    )
    assert (
        result_df.columns == docs.columns
        and values(result_df, "doc_id", "text") == clean_rows
    )


def test_empty_tables(spark):
    assert (
        find_contamination(
            documents(spark), create_df(spark, BENCHMARK_SCHEMA, (1, "a"))
        ).collect()
        == []
    )
    assert values(
        find_contamination(
            create_numbered_docs(spark, ["a b"]), create_df(spark, BENCHMARK_SCHEMA)
        )
    ) == [(0, 2, 0, [], [], False)]
