"""Tests that token counts match the `tokenizers` library."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.building import values
from tests.llm.corpus import documents, generate_prose, with_conflicting_columns
from wardhouse.llm import batches, jobs
from wardhouse.llm.token_counts import BytePairCounter, count_tokens

# Fragments that combine to cover every type of pre-token boundary.
TEXT_FRAGMENTS = [
    *" \n\t'sta1!é中😀\0\x1c\x85\xa0　՘",
    "re",
    "ll",
    "aaa",
    "  ",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def tokenizer_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library_count(tokenizer_file):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter(tokenizer_file) -> BytePairCounter:
    return BytePairCounter(tokenizer_file)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)
    )
)
def test_counts_match_library_for_arbitrary_text(counter, library_count, texts):
    _, counts = counter.count(batches.TextBatch.of(pa.array(texts, pa.string())))
    assert counts.tolist() == list(map(library_count, texts))


def test_counts_edge_case_rows_across_multiple_slices(
    spark, tokenizer_file, library_count, monkeypatch
):
    monkeypatch.setattr(batches, "SLICE_BYTES", 100)
    rows = [
        (None, None),
        (1, ""),
        (2, "é"),
        (2, "é"),
        (3, generate_prose(50_000, seed=1)),
        (4, "ab" * 20_000),
        (5, " " * 999),
    ]
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, *rows)).coalesce(1), tokenizer_file
    )
    assert values(counts_df) == [
        (doc_id, len((text or "").encode()), library_count(text))
        for doc_id, text in rows
    ]
    assert count_tokens(documents(spark), tokenizer_file).collect() == []


def test_counts_match_library_for_sample_documents(spark, sample_data, library_count):
    data_dir = str(sample_data / "sf0.001")
    rows = values(jobs.read_table(spark, data_dir, "documents"), "doc_id", "text")
    expected = [
        (doc_id, library_count(text), library_count(text) > 512)
        for doc_id, text in rows
    ]
    assert (
        values(jobs.token_counts(spark, data_dir), "doc_id", "n_tokens", "over_limit")
        == expected
    )


def test_rejects_non_byte_level_tokenizer(tokenizer_file):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCounter(tokenizer_file.with_name("word_bpe_49k.json"))
