"""Byte-level pre-tokenization of UTF-8 text, using vectorized array operations instead of the tokenizer's regex.

A pre-token is an English contraction; a run of letters, numbers or other symbols with an optional leading
space; or a run of whitespace, excluding the last character if the next pre-token may consume it.
"""

from __future__ import annotations

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from wardhouse.llm.batches import TextBatch

_LETTER, _NUMBER, _SIGN, _WHITE_SPACE = range(4)
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")


def pre_token_starts(text: bytes, boundaries: np.ndarray) -> np.ndarray:
    """Return a mask of pre-token starts over all bytes plus the end offset. Pre-tokens never cross ``boundaries``."""
    data = np.frombuffer(text, np.uint8)
    categories = _classify_bytes(text)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[boundaries] = True
    is_start = is_boundary.copy()
    is_transition = categories[1:] != categories[:-1]
    is_start[1:-1] |= is_transition & (data[:-1] != ord(" "))

    last_spaces = np.flatnonzero(
        is_transition & (categories[:-1] == _WHITE_SPACE) & ~is_boundary[1:-1]
    )
    while (is_continuation := data[last_spaces] >> 6 == 2).any():
        last_spaces -= is_continuation
    is_start[last_spaces] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction[1:], start=1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_start[matches + 1] = False
        is_start[matches + len(contraction)] = True
    return is_start


def _classify_bytes(text: bytes) -> np.ndarray:
    """Return the category of the character that each byte belongs to."""
    ascii_table = bytes(_classify_character(chr(byte)) for byte in range(128)).ljust(
        256, b"\0"
    )
    data = np.frombuffer(text, np.uint8)
    categories = np.frombuffer(bytearray(text).translate(ascii_table), np.uint8)
    positions = np.flatnonzero(data >= 128)
    if len(positions):
        is_char_start = (data[positions] >> 6 == 3) | (
            np.diff(positions, prepend=-2) > 1
        )
        chars = TextBatch(
            data[positions].tobytes(),
            np.append(np.flatnonzero(is_char_start), len(positions)),
        )
        unique_chars, codes = chars.distinct()
        char_categories = np.array(
            [
                _classify_character(char.decode(errors="replace")[0])
                for char in unique_chars.to_pylist()
            ]
        )
        categories[positions] = np.repeat(
            char_categories[codes], np.diff(chars.offsets)
        )
    return categories


def _classify_character(char: str) -> int:
    """Classify a character with the tokenizer library, since its Unicode version defines what counts as a letter."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    probes = {_LETTER: "a", _NUMBER: "1", _SIGN: "!"}
    return next(
        (
            category
            for category, probe in probes.items()
            if len(pre_tokenize(probe + char)) == 1
        ),
        _WHITE_SPACE,
    )
