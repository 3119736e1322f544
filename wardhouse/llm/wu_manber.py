"""Multi-pattern search over an integer sequence, for patterns of equal length.

Based on Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994).
"""

from __future__ import annotations

import numpy as np

_BLOCK_SIZE = 3
_LANE_SIZE = 256
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PatternTable:
    """The shift table and suffix buckets for a matrix with one pattern per row. Patterns must be unique."""

    def __init__(self, patterns: np.ndarray):
        num_patterns, self.width = patterns.shape
        self._patterns = patterns
        self._block = min(_BLOCK_SIZE, (self.width + 1) // 2)
        self._bits = min(max((4 * patterns.size).bit_length(), 10), 24)

        symbols = patterns.ravel()
        ends = np.arange(1, num_patterns + 1) * self.width
        max_shift = min(self.width - self._block + 1, np.iinfo(np.uint8).max)
        self._shifts = np.full(1 << self._bits, max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            self._shifts[self._block_hash(symbols, ends - shift)] = shift

        keys = self._bucket_key(symbols, ends)
        self._by_bucket = np.argsort(keys)
        self._bucket_keys = keys[self._by_bucket]

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern row index of every match, including overlapping matches."""
        ends = self._possible_ends(text)
        keys = self._bucket_key(text, ends)
        bucket_pos, bucket_end = (
            np.searchsorted(self._bucket_keys, keys, side) for side in ("left", "right")
        )
        matched_rows = np.full(len(ends), -1)
        pending = np.flatnonzero(bucket_pos < bucket_end)
        while len(pending):
            rows = self._by_bucket[bucket_pos[pending]]
            is_match = (
                text[ends[pending, None] + np.arange(-self.width, 0)]
                == self._patterns[rows]
            ).all(axis=1)
            matched_rows[pending[is_match]] = rows[is_match]
            bucket_pos[pending] += 1
            pending = pending[~is_match & (bucket_pos[pending] < bucket_end[pending])]
        return ends[matched_rows >= 0] - self.width, matched_rows[matched_rows >= 0]

    def _possible_ends(self, text: np.ndarray) -> np.ndarray:
        """Return candidate end offsets, where the shift is zero. The text is split into lanes scanned in lockstep."""
        cursors = np.arange(self.width, len(text) + 1, _LANE_SIZE)
        lane_ends = np.minimum(cursors + _LANE_SIZE, len(text) + 1)
        ends = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._block_hash(text, cursors)]
            ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(ends)

    def _bucket_key(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Pack each window's suffix hash (its bucket) and prefix hash (its order within the bucket) into one key."""
        prefix_hash = self._block_hash(symbols, ends - self.width + self._block)
        return self._block_hash(symbols, ends) << self._bits | prefix_hash

    def _block_hash(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(ends), np.uint64)
        for offset in range(1, self._block + 1):
            hashes = (
                hashes + symbols[ends - offset].astype(np.uint64)
            ) * _HASH_MULTIPLIER
        return (hashes >> np.uint64(64 - self._bits)).astype(np.int64)
