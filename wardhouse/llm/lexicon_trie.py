"""Vectorized fuzzy lookup of words in a lexicon.

A word's Levenshtein automaton has one state per combination of characters consumed and edit count.
Intersecting it with the lexicon trie adds a trie node to each state, and a state is pruned once its edit
count exceeds the limit of every term in that node's subtree. All words advance one character at a time,
and words with a common prefix share states, which avoids repeatedly traversing the dense top of the trie.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from wardhouse.llm.batches import lengths_to_offsets, concat_ranges

MAX_EDITS = 2

# In a query word, matches any single character of a term at no edit cost.
WILDCARD = "*"

# States per word grow with the trie, so the number of words per batch is this value divided by the node count.
BATCH_NODE_WORDS = 1 << 26


class LexiconTrie:
    """A trie of distinct ``terms``, each with its own maximum edit distance in ``edit_limits``.

    A matching word may have a suffix of up to ``max_suffix_length`` extra characters at no edit cost.
    """

    def __init__(
        self,
        terms: Sequence[str],
        edit_limits: Sequence[int],
        max_suffix_length: int = 0,
    ):
        if not all(terms) or max(edit_limits, default=0) > MAX_EDITS:
            raise ValueError(
                f"A term needs a letter and allows at most {MAX_EDITS} edits"
            )
        # Level order keeps each node's children contiguous.
        prefixes = sorted(
            {"", *(term[:end] for term in terms for end in range(len(term) + 1))},
            key=_level_order_key,
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        self._letters = np.array([-1, *(ord(prefix[-1]) for prefix in prefixes[1:])])
        self._fanouts = np.bincount(
            [nodes[prefix[:-1]] for prefix in prefixes[1:]], minlength=len(nodes)
        )
        self._first_children = lengths_to_offsets(self._fanouts)[:-1] + 1
        self._ending = max_suffix_length
        self._longest_word = max(
            (
                len(term) + limit + max_suffix_length
                for term, limit in zip(terms, edit_limits)
            ),
            default=0,
        )

        # Per node: the term that ends there, that term's edit limit, and the highest edit limit in the subtree.
        self._terms, self._term_edits, self._edits = np.full((3, len(nodes)), -1)
        for index, (term, limit) in enumerate(zip(terms, edit_limits)):
            self._terms[nodes[term]], self._term_edits[nodes[term]] = index, limit
            path = [nodes[term[:end]] for end in range(len(term) + 1)]
            self._edits[path] = np.maximum(self._edits[path], limit)

    def nearest(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's closest matching term index (-1 if none) and edit distance. Ties go to the first term."""
        terms = np.full(len(words), -1)
        edits = np.zeros(len(words), np.int64)
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = lengths_to_offsets(lengths)

        candidates = np.flatnonzero((lengths > 0) & (lengths <= self._longest_word))
        sorted_candidates = candidates[
            np.lexsort(
                [
                    code_points.take(starts[candidates] + pos, mode="clip")
                    for pos in (2, 1, 0)
                ]
            )
        ]
        batch_size = BATCH_NODE_WORDS // len(self._letters) + 1
        for batch in np.split(
            sorted_candidates, range(batch_size, len(sorted_candidates), batch_size)
        ):
            terms[batch], edits[batch] = self._walk(
                code_points, starts[batch], lengths[batch]
            )
        return terms, edits

    def _walk(
        self, code_points: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute `nearest` for the batch of words at offsets ``starts`` in ``code_points``."""
        terms = np.full(len(starts), -1)
        edits = np.zeros(len(starts), np.int64)

        # Each state is a column of (word prefix id, trie node, edit count).
        active_words = np.arange(len(starts))
        prefix_ids = np.zeros(len(active_words), np.int64)
        states = self._closed(np.zeros((3, 1), np.int64))
        for pos in range(self._longest_word):
            if not len(active_words):
                break
            prefix_keys, prefix_ids = np.unique(
                prefix_ids << 32 | code_points[starts[active_words] + pos],
                return_inverse=True,
            )
            states = self._closed(
                self._read(states, prefix_keys >> 32, prefix_keys.astype(np.uint32))
            )

            remaining_chars = lengths[active_words] - pos - 1
            can_accept = remaining_chars <= self._ending
            candidates, (match_terms, match_edits) = (
                active_words[can_accept],
                self._accepted(states, len(prefix_keys))[:, prefix_ids[can_accept]],
            )
            is_better = np.where(
                match_edits == edits[candidates],
                match_terms < terms[candidates],
                match_edits < edits[candidates],
            )
            should_update = (match_terms >= 0) & ((terms[candidates] < 0) | is_better)
            terms[candidates[should_update]], edits[candidates[should_update]] = (
                match_terms[should_update],
                match_edits[should_update],
            )
            is_active = (remaining_chars > 0) & (
                np.bincount(states[0], minlength=len(prefix_keys)) > 0
            )[prefix_ids]
            active_words = active_words[is_active]
            prefix_ids = prefix_ids[is_active]
        return terms, edits

    def _read(
        self, states: np.ndarray, parent_prefix_ids: np.ndarray, code_points: np.ndarray
    ) -> np.ndarray:
        """Advance each parent prefix's states by its next character, as an insertion, a match or a substitution."""
        starts = states[0].searchsorted(parent_prefix_ids)
        ends = states[0].searchsorted(parent_prefix_ids, "right")
        inherited_states = states[:, concat_ranges(starts, ends - starts)]
        inherited_states[0] = np.repeat(
            np.arange(len(parent_prefix_ids)), ends - starts
        )
        child_states = self._children(inherited_states)
        input_chars = code_points[child_states[0]]
        child_states[2] += (self._letters[child_states[1]] != input_chars) & (
            input_chars != ord(WILDCARD)
        )
        inherited_states[2] += 1
        return np.hstack((inherited_states, child_states))

    def _closed(self, states: np.ndarray) -> np.ndarray:
        """Return the sorted epsilon closure over deletions, keeping the minimum edit count per (prefix, node)."""
        layers = [states[:, states[2] <= self._edits[states[1]]]]
        for _ in range(MAX_EDITS):
            deletion_states = self._children(
                layers[-1][:, layers[-1][2] < self._edits[layers[-1][1]]]
            )
            deletion_states[2] += 1
            layers.append(
                deletion_states[
                    :, deletion_states[2] <= self._edits[deletion_states[1]]
                ]
            )
        prefix_ids, nodes, edits = np.hstack(layers)
        state_keys, edits = np.divmod(
            np.sort((prefix_ids << 32 | nodes) * (MAX_EDITS + 1) + edits), MAX_EDITS + 1
        )
        has_min_edits = np.diff(state_keys, prepend=-1) > 0
        return np.stack(
            (
                state_keys[has_min_edits] >> 32,
                state_keys[has_min_edits].astype(np.uint32),
                edits[has_min_edits],
            )
        )

    def _children(self, states: np.ndarray) -> np.ndarray:
        fanouts = self._fanouts[states[1]]
        children = np.repeat(states, fanouts, axis=1)
        children[1] = concat_ranges(self._first_children[states[1]], fanouts)
        return children

    def _accepted(self, states: np.ndarray, count: int) -> np.ndarray:
        """Return a ``(2, count)`` array of the nearest term (or -1) and edit distance for each prefix as a whole word."""
        prefix_ids, nodes, edits = states[:, states[2] <= self._term_edits[states[1]]]
        order = np.lexsort((self._terms[nodes], edits, prefix_ids))
        best = order[np.diff(prefix_ids[order], prepend=-1) > 0]
        nearest = np.repeat([[-1], [0]], count, axis=1)
        nearest[:, prefix_ids[best]] = self._terms[nodes[best]], edits[best]
        return nearest


def _level_order_key(prefix: str) -> tuple[int, str]:
    return len(prefix), prefix
