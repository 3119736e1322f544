"""Detect benchmark text in documents, to keep evaluation data out of the training set.

Words are runs of letters and digits, with ASCII letters lower-cased. Items are matched by word n-grams
(13 words by default); a shorter item is matched in full. Each task searches its documents for all n-grams
at once with `wu_manber`, using words as the alphabet, so the corpus is scanned but not shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_set,
    flatten,
    get,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    zip_with,
)

from wardhouse.llm.batches import (
    TextBatch,
    WordBatch,
    lengths_to_offsets,
    concat_ranges,
    make_text_udf,
)
from wardhouse.llm.expressions import NOT_ALPHANUMERIC, evaluate_once
from wardhouse.llm.wu_manber import PatternTable
from wardhouse.operators.joins import lookup_join
from wardhouse.operators.rows import union_all
from wardhouse.runtime import materialize

_MATCHES_SCHEMA = pa.schema(
    {
        "n_words": pa.int64(),
        "hit_words": pa.list_(pa.int32()),
        "item_ids": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class ContaminationConfig:
    """Settings for contamination detection.

    Attributes:
        window: the n-gram size, i.e. the number of consecutive item words that a document must match.
        min_share: the minimum fraction of matched words for a document to count as contaminated.
        part_bytes: the maximum bytes of item text sent to tasks at a time, unless a single item is larger.
            A larger benchmark is split into chunks, with one pass over the documents per chunk.
    """

    window: int = 13
    min_share: Fraction = Fraction(1, 20)
    part_bytes: int = 8 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Find n-gram overlap between ``docs`` (doc_id, text) and ``benchmark`` (item_id, text), ignoring other columns.

    Returns one row per row of ``docs``, including duplicates and null ids: ``doc_id``, ``n_words``,
    ``n_hit`` (words covered by a matching n-gram), ``spans`` (zero-based, end-exclusive ranges of
    those words), ``item_ids`` (distinct, as sorted strings) and ``contaminated``.

    Null or empty text has no words, in either input. An item with a null id still matches but isn't listed.
    Texts are never truncated. Empty ``docs`` produces no rows, and an empty ``benchmark`` produces no hits.
    """
    matches_df = _with_benchmark_matches(
        docs.select("doc_id", "text"), benchmark, config
    )
    return matches_df.select(
        "row.doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        _positions_to_ranges(col("hit_words")).alias("spans"),
        "item_ids",
        _is_contaminated(config).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the rows of ``docs`` that `find_contamination` doesn't flag, with all columns unchanged."""
    return (
        _with_benchmark_matches(docs, benchmark, config)
        .where(~_is_contaminated(config))
        .select("row.*")
    )


def _is_contaminated(config: ContaminationConfig) -> Column:
    hit_count = size("hit_words").cast("long")
    threshold = config.min_share
    return (hit_count > 0) & (
        hit_count * threshold.denominator >= col("n_words") * threshold.numerator
    )


def _positions_to_ranges(positions: Column) -> Column:
    """Collapse sorted distinct integers into end-exclusive ``(start, end)`` ranges."""

    def to_ranges(sorted_positions: Column) -> Column:
        first_positions = F.filter(
            sorted_positions,
            lambda pos, i: ~get(sorted_positions, i - 1).eqNullSafe(pos - 1),
        )
        last_positions = F.filter(
            sorted_positions,
            lambda pos, i: ~get(sorted_positions, i + 1).eqNullSafe(pos + 1),
        )
        return zip_with(
            first_positions,
            last_positions,
            lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
        )

    return evaluate_once(positions, to_ranges)


def _with_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return each document as a ``row`` struct, along with the fields of `_MATCHES_SCHEMA`."""
    keyed_df = docs.select(
        struct("*").alias("row"), sha2("text", 256).alias("digest"), "text"
    )

    def match_items(items: list[Row]) -> DataFrame:
        match_udf = make_text_udf(
            _NgramIndex(items, config.window).find, _MATCHES_SCHEMA
        )
        return keyed_df.withColumn("found", match_udf(col("text"))).select(
            "row", "digest", "found.*"
        )

    chunks = _parts(benchmark, config.part_bytes)
    matches_df = match_items(next(chunks))
    extra_match_dfs = [
        materialize(match_items(chunk).where(size("hit_words") > 0).drop("row"), "hits")
        for chunk in chunks
    ]
    if not extra_match_dfs:
        return matches_df

    array_cols = ("hit_words", "item_ids")
    agg_exprs = (
        flatten(collect_set(name)).alias(f"more_{name}") for name in array_cols
    )
    aggregated_df = materialize(
        union_all(extra_match_dfs).groupBy("digest").agg(*agg_exprs), "hits"
    )
    merged_cols = {
        name: sort_array(array_union(name, coalesce(f"more_{name}", name)))
        for name in array_cols
    }
    return lookup_join(
        matches_df, aggregated_df, "digest", keys_like=keyed_df
    ).withColumns(merged_cols)


def _parts(benchmark: DataFrame, max_bytes: int) -> Iterator[list[Row]]:
    """Yield benchmark items in size-bounded chunks, or a single empty chunk if there are no items."""
    items_df = benchmark.select(
        col("item_id").cast("string"), "text", octet_length("text").alias("bytes")
    )
    chunk, chunk_bytes = [], 0
    for item in items_df.where(col("bytes") > 0).distinct().toLocalIterator():
        if chunk and chunk_bytes + item.bytes > max_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk.append(item)
        chunk_bytes += item.bytes
    yield chunk


class _NgramIndex:
    """Index of benchmark n-grams. Uses one table per length, so a short item doesn't limit every Wu-Manber shift."""

    def __init__(self, items: list[Row], ngram_size: int):
        self._item_ids = [item.item_id for item in items]
        words = WordBatch.of(
            TextBatch.of(pa.array([item.text for item in items], pa.string())),
            NOT_ALPHANUMERIC,
        )
        self._symbols = {
            word: symbol for symbol, word in enumerate(words.vocabulary.to_pylist())
        }
        lengths = np.diff(words.offsets)
        widths = np.minimum(lengths, ngram_size)
        self._tables = []
        for width in np.unique(widths[widths > 0]):
            item_indices = np.flatnonzero(widths == width)
            ngram_counts = lengths[item_indices] - width + 1
            ngrams = np.lib.stride_tricks.sliding_window_view(words.codes, width)
            patterns, pattern_ids = np.unique(
                ngrams[concat_ranges(words.offsets[item_indices], ngram_counts)],
                axis=0,
                return_inverse=True,
            )
            items_by_pattern = np.repeat(item_indices, ngram_counts)[
                np.argsort(pattern_ids)
            ]
            self._tables.append(
                (
                    PatternTable(patterns),
                    lengths_to_offsets(np.bincount(pattern_ids)),
                    items_by_pattern,
                )
            )

    def find(self, texts: TextBatch) -> tuple[np.ndarray, pa.Array, list[list[str]]]:
        words = WordBatch.of(texts, NOT_ALPHANUMERIC)
        unknown_symbol = len(self._symbols)
        symbols = np.array(
            [
                self._symbols.get(word, unknown_symbol)
                for word in words.vocabulary.to_pylist()
            ],
            np.int32,
        )
        sequence = symbols[words.codes]

        is_hit = np.zeros(len(sequence), bool)
        items_by_doc = defaultdict(set)
        for table, item_offsets, items_by_pattern in self._tables:
            starts, pattern_ids = table.search(sequence)
            doc_indices = np.searchsorted(words.offsets, starts, "right") - 1
            within_doc = starts + table.width <= words.offsets[doc_indices + 1]
            for offset in range(table.width):
                is_hit[starts[within_doc] + offset] = True
            for doc_index, pattern_id in set(
                zip(doc_indices[within_doc].tolist(), pattern_ids[within_doc].tolist())
            ):
                items_by_doc[doc_index].update(
                    items_by_pattern[
                        item_offsets[pattern_id] : item_offsets[pattern_id + 1]
                    ].tolist()
                )

        hits = np.flatnonzero(is_hit)
        hit_offsets = np.searchsorted(hits, words.offsets)
        positions = hits - np.repeat(words.offsets[:-1], np.diff(hit_offsets))
        item_ids = [
            sorted(
                {self._item_ids[item_index] for item_index in items_by_doc[doc_index]}
                - {None}
            )
            for doc_index in range(len(texts))
        ]
        return (
            np.diff(words.offsets),
            pa.ListArray.from_arrays(hit_offsets, positions.astype(np.int32)),
            item_ids,
        )
