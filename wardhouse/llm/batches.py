"""Text batches stored as flat NumPy arrays, for operators that run Python inside Spark tasks."""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema

# Pickle this package by value, so executors need only the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

# Texts are processed in slices of about this size, regardless of the session's Arrow batch size.
SLICE_BYTES = 4 << 20


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment. An empty segment sums to zero."""
    return np.diff(lengths_to_offsets(values)[offsets])


@dataclass(frozen=True)
class TextBatch:
    """UTF-8 texts in one contiguous buffer: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBatch:
        """Build a batch from a string or binary array, treating nulls as empty texts."""
        filled = pc.fill_null(texts.cast(pa.large_binary()), b"")
        offsets = lengths_to_offsets(pc.binary_length(filled).to_numpy())
        if not offsets[-1]:
            return cls(b"", offsets)
        _, offsets_buffer, data_buffer = filled.buffers()
        start_offset = np.frombuffer(offsets_buffer, np.int64)[filled.offset]
        return cls(data_buffer.slice(start_offset, offsets[-1]).to_pybytes(), offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the batch, returning a binary array of distinct texts and each text's index in it."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(self), buffers
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


@dataclass(frozen=True)
class WordBatch:
    """A batch of texts tokenized into words, with ASCII letters lower-cased.

    Attributes:
        vocabulary: the distinct words, as a binary array.
        codes: the ``vocabulary`` index of each word, in text order.
        starts: the starting byte offset of each word.
        offsets: text ``i`` contains the words from ``offsets[i]`` up to ``offsets[i + 1]``, exclusive.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: TextBatch, separators: str) -> WordBatch:
        """Tokenize ``texts`` on ``separators``, the body of an ASCII-only regex character class."""
        lowercased = texts.data.lower()
        separator_pattern = re.compile(f"[{separators}]")
        is_word_byte = np.frombuffer(
            lowercased.translate(
                bytes(not separator_pattern.match(chr(byte)) for byte in range(256))
            ),
            bool,
        )
        follows_boundary = np.concatenate(([True], ~is_word_byte))
        follows_boundary[texts.offsets] = True
        is_word_start = is_word_byte & follows_boundary[:-1]
        word_bytes = np.frombuffer(lowercased, np.uint8)[is_word_byte]
        words = TextBatch(
            word_bytes.tobytes(),
            np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
        )
        starts = np.flatnonzero(is_word_start)
        return cls(*words.distinct(), starts, np.searchsorted(starts, texts.offsets))


def make_text_udf(
    batch_fn: Callable[[TextBatch], Sequence], schema: pa.Schema
) -> Callable[[Column], Column]:
    """Create a text-to-struct Arrow UDF. ``batch_fn`` returns one array per ``schema`` field for each text batch."""

    def apply(texts: pa.Array) -> pa.Array:
        results = [
            pa.record_batch(list(batch_fn(batch)), schema=schema).to_struct_array()
            for batch in _iter_text_batches(texts)
        ]
        return pa.concat_arrays(results)

    return arrow_udf(apply, from_arrow_schema(schema))


def _iter_text_batches(texts: pa.Array) -> Iterator[TextBatch]:
    starts = lengths_to_offsets(pc.fill_null(pc.binary_length(texts), 0).to_numpy())[
        :-1
    ]
    split_indices = np.flatnonzero(np.diff(starts // SLICE_BYTES)) + 1
    for start, end in pairwise([0, *split_indices, len(texts)]):
        yield TextBatch.of(texts[start:end])
