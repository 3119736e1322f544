"""Find lexicon terms in texts with fuzzy matching, and weight each mention by its context."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace

from wardhouse.llm.batches import TextBatch, WordBatch
from wardhouse.llm.expressions import NOT_ALPHANUMERIC, null_to_empty
from wardhouse.llm.lexicon_trie import MAX_EDITS, WILDCARD, LexiconTrie

# Cue words for reported speech and second-person address in English, German, French and Spanish.
_REPORTING_WORDS = """said says wrote called calling quote quoted word words term slur insult
    sagte schrieb nannte zitat wort begriff schimpfwort
    dit écrit traité citation mot terme insulte
    dijo escribió llamó cita palabra término insulto"""
_SECOND_PERSON_WORDS = """you your yours yourself
    du dich dir dein deine euch
    tu toi vous votre
    tú eres usted ustedes vosotros"""

# Minimum term lengths that allow one edit and two edits. Shorter terms would match too many unrelated words.
_EDIT_LENGTH_THRESHOLDS = (5, 9)

SPELLINGS_PER_TERM = MAX_EDITS + 1

# A term ending in this marker, which never occurs in a word, is a stem. A stem matches with any short
# suffix, e.g. "idiot-" matches "idiots" and "idiotisch".
STEM_MARK = "-"
MAX_SUFFIX_LENGTH = 4

# Between two letters, this digit is a single-letter wildcard, even for terms that allow no edits.
_MASK_CHAR = "0"
_INNER_MASK_PATTERN = re.compile(rf"(?<=[^\W\d]){_MASK_CHAR}(?=[^\W\d])")


@dataclass(frozen=True)
class ContextConfig:
    """Settings for weighting a mention by its context.

    Attributes:
        window: number of words on each side to search for cue words.
        longest_quotation: maximum number of words between quotation marks that counts as a quotation.
        quoted, reported: weight multipliers for a term inside a quotation and for one near a reporting word.
        addressed: weight multiplier for a term near an addressing word, if it is neither quoted nor reported.
    """

    window: int = 4
    longest_quotation: int = 40
    quoted: float = 0.2
    reported: float = 0.4
    addressed: float = 2.0
    reporting_words: frozenset[str] = frozenset(_REPORTING_WORDS.split())
    addressing_words: frozenset[str] = frozenset(_SECOND_PERSON_WORDS.split())


@dataclass(frozen=True)
class MentionMatrix:
    """A sparse text-by-spelling matrix. Spelling ``term * SPELLINGS_PER_TERM + e`` is that term with ``e`` edits.

    Attributes:
        n_words: word count of each text.
        texts, spellings, weights: row, column and value of each entry, sorted by text. Each weight is the
            sum over the entry's occurrences.
        forms: number of distinct word forms among each entry's occurrences.
    """

    n_words: np.ndarray
    texts: np.ndarray
    spellings: np.ndarray
    weights: np.ndarray
    forms: np.ndarray


def normalize_text(text: Column | str) -> Column:
    """Lower-case the text, normalise quotation marks, and mask symbols inside words, as in "f*ol".

    Other non-ASCII punctuation, symbols and separators are replaced with spaces.
    """
    plain_quotes = regexp_replace(lower(null_to_empty(text)), "[“”„«»]", '"')
    cleaned = regexp_replace(plain_quotes, r"[^\x00-\x7F](?<=[\p{P}\p{S}\p{Z}])", " ")
    return regexp_replace(cleaned, r"[*@$!#](?<=\p{L}.)(?=\p{L})", _MASK_CHAR)


class MentionFinder:
    """Finds ``terms`` in `normalize_text` output. Words in ``allowlist`` are excluded from fuzzy and stem matches."""

    def __init__(
        self,
        terms: Sequence[str],
        context: ContextConfig,
        allowlist: frozenset[str] = frozenset(),
    ):
        is_stem = np.array([term.endswith(STEM_MARK) for term in terms], bool)
        whole_terms = list(compress(terms, ~is_stem))
        stems = [term.removesuffix(STEM_MARK) for term in compress(terms, is_stem)]
        self._whole = LexiconTrie(
            whole_terms,
            [
                sum(len(term) >= min_len for min_len in _EDIT_LENGTH_THRESHOLDS)
                for term in whole_terms
            ],
        )
        self._stems = LexiconTrie(stems, [0] * len(stems), MAX_SUFFIX_LENGTH)
        self._whole_numbers = np.flatnonzero(~is_stem)
        self._stem_numbers = np.flatnonzero(is_stem)
        self.terms = terms
        self._context = context
        self._harmless = allowlist

    def find(
        self, texts: TextBatch, among: frozenset[str] | None = None
    ) -> MentionMatrix:
        """Return the mentions in ``texts``. If ``among`` is given, only those candidate words are looked up."""
        words = WordBatch.of(texts, NOT_ALPHANUMERIC)
        vocabulary = [
            word.decode(errors="replace") for word in words.vocabulary.to_pylist()
        ]
        candidates = (
            vocabulary
            if among is None
            else [word if word in among else "" for word in vocabulary]
        )
        spellings = self._spellings(candidates)
        rows, positions = np.nonzero((spellings >= 0).take(words.codes, axis=1))
        text_ids = np.searchsorted(words.offsets, positions, "right") - 1
        codes = words.codes[positions]
        cells, cell_indices = np.unique(
            text_ids << 32 | spellings[rows, codes], return_inverse=True
        )
        weights = np.bincount(
            cell_indices, self._weights(texts, words, vocabulary, positions, text_ids)
        )
        form_counts = np.bincount(np.unique(cell_indices << 32 | codes) >> 32)
        return MentionMatrix(
            np.diff(words.offsets),
            cells >> 32,
            cells.astype(np.int32),
            weights,
            form_counts,
        )

    def _spellings(self, vocabulary: list[str]) -> np.ndarray:
        """Return each word's spelling id as a whole-term match (row 0) and a stem match (row 1), or -1 if unmatched."""
        spellings = np.full((2, len(vocabulary)), -1)
        patterns = [
            _INNER_MASK_PATTERN.sub(WILDCARD, word) if _MASK_CHAR in word else word
            for word in vocabulary
        ]
        (term_ids, edits), (stem_ids, _) = self._whole.nearest(
            patterns
        ), self._stems.nearest(patterns)
        # A wildcard match is still inexact, so count each masked letter as an edit.
        for code in np.flatnonzero(term_ids >= 0).tolist():
            if (
                WILDCARD in patterns[code]
                and vocabulary[code] != self.terms[self._whole_numbers[term_ids[code]]]
            ):
                edits[code] = min(
                    edits[code] + patterns[code].count(WILDCARD), MAX_EDITS
                )
        spellings[0, term_ids >= 0] = (
            self._whole_numbers[term_ids[term_ids >= 0]] * SPELLINGS_PER_TERM
            + edits[term_ids >= 0]
        )
        spellings[1, stem_ids >= 0] = (
            self._stem_numbers[stem_ids[stem_ids >= 0]] * SPELLINGS_PER_TERM
        )
        for row, is_inexact in enumerate((edits > 0, stem_ids >= 0)):
            inexact_codes = np.flatnonzero(is_inexact).tolist()
            spellings[
                row,
                [code for code in inexact_codes if vocabulary[code] in self._harmless],
            ] = -1
        return spellings

    def _weights(
        self,
        texts: TextBatch,
        words: WordBatch,
        vocabulary: list[str],
        positions: np.ndarray,
        text_ids: np.ndarray,
    ) -> np.ndarray:
        context = self._context
        windows = positions[:, None] + np.arange(-context.window, context.window + 1)
        neighbours = words.codes[
            windows.clip(
                words.offsets[text_ids, None], words.offsets[text_ids + 1, None] - 1
            )
        ]

        def is_near(cues: frozenset[str]) -> np.ndarray:
            codes = [
                code
                for code in np.unique(neighbours).tolist()
                if vocabulary[code] in cues
            ]
            return np.isin(neighbours, codes).any(axis=1)

        quoted = self._in_quotation(texts, words, positions, text_ids)
        reported = is_near(context.reporting_words)
        addressed = is_near(context.addressing_words) & ~quoted & ~reported
        return (
            context.quoted**quoted
            * context.reported**reported
            * context.addressed**addressed
        )

    def _in_quotation(
        self,
        texts: TextBatch,
        words: WordBatch,
        positions: np.ndarray,
        text_ids: np.ndarray,
    ) -> np.ndarray:
        """Return whether each word is inside a closed quotation of at most ``longest_quotation`` words.

        A word is inside a quotation if an odd number of quotation marks precede it in its text.
        """
        quotes = np.append(
            np.flatnonzero(np.frombuffer(texts.data, np.uint8) == ord('"')),
            len(texts.data),
        )
        closing = quotes.searchsorted(words.starts[positions])
        is_open = (closing - quotes.searchsorted(texts.offsets[text_ids])) % 2 == 1
        length = words.starts.searchsorted(quotes[closing]) - words.starts.searchsorted(
            quotes[closing - 1]
        )
        return (
            is_open
            & (quotes[closing] < texts.offsets[text_ids + 1])
            & (length <= self._context.longest_quotation)
        )
