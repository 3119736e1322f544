"""Count the tokens a byte-level BPE tokenizer would produce for each document.

Each task splits a batch of texts into pre-tokens and deduplicates them into one ragged array. Each
vectorized step applies every pre-token's lowest-ranked merge, until no merges remain.
"""

from __future__ import annotations

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardhouse.llm.batches import (
    TextBatch,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    make_text_udf,
)
from wardhouse.llm.pre_tokens import pre_token_starts

_NO_MERGE = np.iinfo(np.int32).max
_COUNTS_SCHEMA = pa.schema({"n_bytes": pa.int64(), "n_tokens": pa.int64()})


def count_tokens(docs: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row of ``docs`` (doc_id, text), including duplicates.

    ``tokenizer_file`` is a byte-level BPE tokenizer in the ``tokenizers`` library's JSON format, located
    on the submitting host. No special tokens are added, and there is no truncation or padding, whatever
    the text length. A special token that appears in the text counts as one token. Null text is treated as
    empty, null ids pass through, and other columns are ignored. Empty input produces empty output.
    """
    count_udf = make_text_udf(BytePairCounter(tokenizer_file).count, _COUNTS_SCHEMA)
    return docs.select("doc_id", count_udf(col("text")).alias("counts")).select(
        "doc_id", "counts.*"
    )


class BytePairCounter:
    """Token counter that stores BPE merge rules as arrays. Raises ValueError for tokenizers it would miscount."""

    def __init__(self, tokenizer_file: str | Path):
        config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(
                f"{tokenizer_file} is not a plain byte-level BPE tokenizer"
            )
        vocab = config["model"]["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        self._byte_symbols = np.array(
            [vocab[character] for character in _byte_characters()], np.int32
        )
        self._merged_symbols = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )

        # Append a sentinel greater than any pair key so that searchsorted always returns a valid index.
        keys = np.array(
            [
                *(vocab[left] << 32 | vocab[right] for left, right in merges),
                np.iinfo(np.int64).max,
            ]
        )
        self._pair_ranks = np.argsort(keys).astype(np.int32)
        self._pair_keys = keys[self._pair_ranks]
        self._byte_pair_ranks = self._ranks(
            self._byte_symbols[:, None], self._byte_symbols
        )

        special_tokens = sorted(
            (token["content"].encode() for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile(b"|".join(map(re.escape, special_tokens)) or b"(?!)")

    def count(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte count and token count of each text."""
        special_starts, special_ends = self._special_spans(texts)
        is_start = pre_token_starts(
            texts.data, np.concatenate((texts.offsets, special_starts, special_ends))
        )
        is_start[
            concat_ranges(special_starts + 1, special_ends - special_starts - 1)
        ] = False
        pre_tokens = TextBatch(texts.data, np.flatnonzero(is_start))

        unique_pre_tokens, codes = pre_tokens.distinct()
        token_counts = self._surviving_symbols(TextBatch.of(unique_pre_tokens))[codes]
        token_counts[pre_tokens.offsets.searchsorted(special_starts)] = 1
        return np.diff(texts.offsets), segment_sums(
            token_counts, pre_tokens.offsets.searchsorted(texts.offsets)
        )

    def _special_spans(self, texts: TextBatch) -> np.ndarray:
        bounds = zip(texts.offsets.tolist(), texts.offsets[1:].tolist())
        spans = [
            match.span()
            for start, end in bounds
            for match in self._special.finditer(texts.data, start, end)
        ]
        return np.array(spans, np.int64).reshape(-1, 2).T

    def _surviving_symbols(self, pre_tokens: TextBatch) -> np.ndarray:
        """Return the number of symbols in each pre-token after all merges have been applied."""
        data = np.frombuffer(pre_tokens.data, np.uint8)
        # ranks[i] is the rank of the pair starting at position i, so a sequence's last position has no rank.
        symbols = self._byte_symbols[data]
        ranks = self._byte_pair_ranks[data, np.roll(data, -1)]
        symbol_counts = np.diff(pre_tokens.offsets)
        active = np.arange(len(pre_tokens))
        while len(active):
            lengths = symbol_counts[active]
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            target_ranks = np.repeat(min_ranks, lengths)
            keep_mask = target_ranks != _NO_MERGE
            merge_positions = _without_overlaps(
                np.flatnonzero(keep_mask & (ranks == target_ranks))
            )

            symbols[merge_positions] = self._merged_symbols[ranks[merge_positions]]
            ranks[merge_positions] = -1
            keep_mask[merge_positions + 1] = False
            symbol_counts[active] -= np.diff(np.searchsorted(merge_positions, offsets))
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            active = active[min_ranks != _NO_MERGE]

            new_symbol_positions = np.flatnonzero(ranks < 0)
            stale_positions = np.concatenate(
                (new_symbol_positions, np.maximum(new_symbol_positions - 1, 0))
            )
            ranks[stale_positions] = self._ranks(
                symbols[stale_positions], symbols.take(stale_positions + 1, mode="clip")
            )
        return symbol_counts

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pair_keys, keys)
        return np.where(
            self._pair_keys[indices] == keys, self._pair_ranks[indices], _NO_MERGE
        )


def _without_overlaps(positions: np.ndarray) -> np.ndarray:
    """Drop overlapping merges, as in "aaaa", by keeping every other position of each consecutive run from the left."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) & 1 == 0]


def _byte_characters() -> list[str]:
    """Return the byte-to-Unicode table: visible Latin-1 bytes map to themselves, others to code points from 256 up."""
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return [
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte)
        for byte in range(256)
    ]


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (
            config.get("normalizer")
            or pre_tokenizer.get("add_prefix_space")
            or any(map(model.get, unsupported_options))
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
    )
