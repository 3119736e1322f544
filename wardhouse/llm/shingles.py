"""Build each document's set of word n-grams (*shingles*), ordered with the corpus's rarest shingles first.

Counting with one row per shingle would shuffle several times the corpus size. Instead, documents are
hash-partitioned into *chunks* by id, and shingle hashes into *buckets*. Each chunk sends each bucket one
packed list of distinct shingles and their counts, and the bucket returns those that occur more than
once in the corpus. This costs about four bytes per shingle and avoids skew from frequent shingles.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, pmod
from pyspark.sql.pandas.types import from_arrow_schema

from wardhouse.llm.batches import (
    TextBatch,
    WordBatch,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from wardhouse.llm.expressions import WHITE_SPACE, null_to_empty

# Target bytes of text per chunk, and of source text whose shingles go to one bucket.
CHUNK_BYTES = 4 << 20
BUCKET_BYTES = 8 << 20

_ROW_BYTES = 16
_HASH_BITS = 57
_COUNT_REQUEST_SCHEMA = pa.schema(
    {
        "chunk": pa.int32(),
        "bucket": pa.int32(),
        "keys": pa.list_(pa.int32()),
        "counts": pa.list_(pa.int32()),
    }
)
_COUNT_RESPONSE_SCHEMA = pa.schema(
    {
        "chunk": pa.int32(),
        "bucket": pa.int32(),
        "keys": pa.list_(pa.int32()),
        "levels": pa.list_(pa.int8()),
    }
)
_SHINGLE_SETS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_rows": pa.int64(),
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "tokens": pa.list_(pa.int64()),
    }
)


def build_ordered_shingle_sets(
    docs: DataFrame, ngram_size: int, threshold: Fraction
) -> DataFrame:
    """Return one shingle set per ``doc_id``, using the lexicographically greatest text if an id has several.

    ``n_rows`` is the id's input row count. ``digest`` is a fingerprint of the set of ``n_shingles``
    shingles, or null if the set is empty. ``tokens`` holds the shingles shared with another document, in
    ascending order, each encoded as the bit length of its document frequency followed by 57 bits of its hash.

    ``tokens`` is null if shared shingles make up less than ``threshold`` of the set, since no document
    can then reach that similarity. It may also be null for all but the minimum id with a given digest.
    """
    spark = docs.sparkSession
    texts, total_bytes = _prepare_texts_with_size(docs)
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_chunks, n_buckets = (
        n_partitions * math.ceil(total_bytes / target_bytes / n_partitions)
        for target_bytes in (CHUNK_BYTES, BUCKET_BYTES)
    )
    counter = _ShingleCounter(ngram_size, threshold, n_buckets)

    def repartition_and_group(df: DataFrame, id_col: str) -> GroupedData:
        """Assign groups to partitions round-robin. Hashing so few ids would give some tasks twice the load."""
        return df.repartitionById(n_partitions, id_col).groupBy(id_col)

    # Both consumers of the chunks reuse the same shuffle files.
    by_chunk = repartition_and_group(
        texts.withColumn("chunk", pmod(F.hash("doc_id"), lit(n_chunks))), "chunk"
    )
    requests = by_chunk.applyInArrow(
        lambda chunk: counter.ask(chunk), from_arrow_schema(_COUNT_REQUEST_SCHEMA)
    )
    responses = repartition_and_group(requests, "bucket").applyInArrow(
        lambda bucket: counter.answer(bucket), from_arrow_schema(_COUNT_RESPONSE_SCHEMA)
    )
    return by_chunk.cogroup(repartition_and_group(responses, "chunk")).applyInArrow(
        lambda chunk, chunk_responses: counter.order(chunk, chunk_responses),
        from_arrow_schema(_SHINGLE_SETS_SCHEMA),
    )


def _prepare_texts_with_size(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return ``(doc_id, text, n_rows)`` for rows with a non-null id, and an upper bound on their size in bytes.

    Ids are normally deduplicated within each chunk. They are deduplicated up front only if one id's
    duplicate rows would fill a chunk, using an aggregation that shuffles one row per id from each task.
    """
    docs_with_id = docs.where(col("doc_id").isNotNull())
    texts = docs_with_id.select(
        col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )
    row_bytes = octet_length("text").cast("long") + _ROW_BYTES
    bytes_by_id = texts.groupBy("doc_id").agg(
        F.sum(row_bytes).alias("all"),
        (F.sum(row_bytes) - F.max(row_bytes)).alias("spare"),
    )
    total_bytes, max_duplicate_bytes = (
        value or 1 for value in bytes_by_id.agg(F.sum("all"), F.max("spare")).first()
    )
    if max_duplicate_bytes > CHUNK_BYTES:
        return (
            texts.groupBy("doc_id").agg(
                F.max("text").alias("text"), count("*").alias("n_rows")
            ),
            total_bytes,
        )
    return texts.withColumn("n_rows", lit(1)), total_bytes


def hash_shingles(texts: TextBatch, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes, and their offsets.

    A text with at least one but fewer than ``ngram_size`` words yields a single shingle.
    """
    words = WordBatch.of(texts, WHITE_SPACE)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.vocabulary.to_pylist()), np.uint64
    )
    lengths = np.diff(words.offsets)
    # Zero-pad each text so that a short text's window doesn't extend into the next text.
    padded_offsets = lengths_to_offsets(lengths + ngram_size)
    padded = np.zeros(padded_offsets[-1] + ngram_size, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], lengths)] = word_hashes[words.codes]
    window_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for step in range(ngram_size):
        window_hashes += padded[step : step + len(window_hashes)]
        window_hashes *= np.uint64(0x9E3779B97F4A7C15)
        window_hashes ^= window_hashes >> np.uint64(29)

    counts = np.where(lengths > 0, np.maximum(lengths - ngram_size + 1, 1), 0)
    hashes = window_hashes[concat_ranges(padded_offsets[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first_occurrence = np.ones(len(hashes) + 1, bool)
    is_first_occurrence[1:-1] = hashes[1:] != hashes[:-1]
    is_first_occurrence[offsets] = True
    return hashes[is_first_occurrence[:-1]], lengths_to_offsets(
        segment_sums(is_first_occurrence[:-1], offsets)
    )


@dataclass(frozen=True)
class _ShingleCounter:
    """Order shingles by document frequency in three stages: count per chunk, sum per bucket, sort each set.

    A shingle's *address* is its bucket plus a 32-bit key. Shingles whose addresses collide are counted
    together, which can only overestimate their frequency, and does so consistently across documents.
    """

    width: int
    threshold: Fraction
    buckets: int

    def ask(self, chunk: pa.Table) -> pa.Table:
        _, _, hashes, _ = self._sets(chunk)
        addresses, counts = np.unique(self._addresses(hashes), return_counts=True)
        buckets, sizes = np.unique(addresses >> 32, return_counts=True)
        list_arrays = (
            pa.ListArray.from_arrays(lengths_to_offsets(sizes), values.astype(np.int32))
            for values in (addresses, counts)
        )
        return pa.table(
            [np.full(len(buckets), chunk["chunk"][0].as_py()), buckets, *list_arrays],
            schema=_COUNT_REQUEST_SCHEMA,
        )

    def answer(self, requests: pa.Table) -> pa.Table:
        (keys, offsets), (counts, _) = _flatten_with_offsets(
            requests["keys"]
        ), _flatten_with_offsets(requests["counts"])
        _, inverse = np.unique(keys, return_inverse=True)
        frequencies = np.bincount(inverse, counts)[inverse]
        is_shared = frequencies > 1
        levels = np.frexp(frequencies[is_shared])[1].astype(np.int8)
        sizes = segment_sums(is_shared, offsets)
        list_arrays = (
            pa.ListArray.from_arrays(lengths_to_offsets(sizes), values)
            for values in (keys[is_shared], levels)
        )
        return pa.table(
            [requests["chunk"], requests["bucket"], *list_arrays],
            schema=_COUNT_RESPONSE_SCHEMA,
        ).filter(sizes > 0)

    def order(self, chunk: pa.Table, responses: pa.Table) -> pa.Table:
        ids, n_rows, hashes, offsets = self._sets(chunk)
        levels = self._levels(self._addresses(hashes), responses)
        all_tokens = levels << _HASH_BITS | (
            hashes >> np.uint64(64 - _HASH_BITS)
        ).astype(np.int64)
        sizes = np.diff(offsets)
        candidate_mask = (
            segment_sums(levels > 0, offsets) * self.threshold.denominator
            >= sizes * self.threshold.numerator
        )

        digests = []
        token_lists = []
        seen_digests = {None}
        for (start, end), is_candidate in zip(
            pairwise(offsets.tolist()), candidate_mask
        ):
            digest = (
                xxhash.xxh3_128_digest(hashes[start:end].tobytes())
                if end > start
                else None
            )
            needs_tokens = is_candidate and digest not in seen_digests
            token_lists.append(
                np.sort(all_tokens[start:end][levels[start:end] > 0])
                if needs_tokens
                else None
            )
            digests.append(digest)
            seen_digests.add(digest)
        return pa.table(
            [ids, n_rows, sizes, digests, token_lists], schema=_SHINGLE_SETS_SCHEMA
        )

    def _sets(
        self, chunk: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the chunk's sorted distinct ids, their row counts, and their `hash_shingles` hashes and offsets."""
        sort_indices = pc.sort_indices(
            chunk, [("doc_id", "ascending"), ("text", "descending")]
        ).to_numpy()
        ids, group_starts = np.unique(
            chunk["doc_id"].to_numpy()[sort_indices], return_index=True
        )
        n_rows = segment_sums(
            chunk["n_rows"].to_numpy()[sort_indices],
            np.append(group_starts, len(sort_indices)),
        )
        return (
            ids,
            n_rows,
            *hash_shingles(
                TextBatch.of(
                    chunk["text"].take(sort_indices[group_starts]).combine_chunks()
                ),
                self.width,
            ),
        )

    def _addresses(self, hashes: np.ndarray) -> np.ndarray:
        key_bits = np.uint64(32)
        buckets = (hashes >> key_bits) * np.uint64(self.buckets) >> key_bits
        return (buckets << key_bits | hashes.astype(np.uint32)).astype(np.int64)

    @staticmethod
    def _levels(addresses: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Look up each address's level (bit length of its document frequency); zero if unique to one document."""
        (keys, offsets), (levels, _) = _flatten_with_offsets(
            responses["keys"]
        ), _flatten_with_offsets(responses["levels"])
        shared_addresses = responses["bucket"].to_numpy().astype(np.int64)[
            offsets_to_segment_ids(offsets)
        ] << 32 | keys.astype(np.uint32)
        indices = (
            pc.index_in(addresses, pa.array(shared_addresses))
            .fill_null(len(shared_addresses))
            .to_numpy()
        )
        return np.append(levels, 0).astype(np.int64)[indices]


def _flatten_with_offsets(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )
