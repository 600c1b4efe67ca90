"""Word-level relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel, SPIRE 2010)."""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc

from showledger.llm.arrays import is_run_start
from showledger.llm.words import Words


class ReferenceBlock:
    """Word-level suffix array over passages, sorted by at least the first ``min_words`` words.

    Words are compared bytewise. A unique sentinel after each passage prevents matches from crossing
    passage boundaries.
    """

    def __init__(self, words: Words, min_words: int):
        self._words, self._min_words = words, min_words
        self._first = words.first[:-1] + np.arange(len(words.counts))
        encoded_words = pc.dictionary_encode(words.take(np.arange(len(words))))
        sentinels = len(encoded_words.dictionary) + np.arange(len(words.counts))
        rank = np.insert(
            encoded_words.indices.to_numpy().astype(np.int64),
            words.first[1:],
            sentinels,
        )

        # Prefix doubling: suffixes with equal rank at a level share their first 2^level words.
        self._ranks = [rank]
        for level in range(min_words.bit_length()):
            rank_pairs = rank << 32
            rank_pairs[: -(1 << level)] |= rank[1 << level :]
            self._suffixes = np.argsort(rank_pairs)
            rank = np.empty_like(rank)
            rank[self._suffixes] = np.cumsum(is_run_start(rank_pairs[self._suffixes]))
            self._ranks.append(rank)
        self._order = np.empty_like(rank)
        self._order[self._suffixes] = np.arange(len(rank))

    def long_factors(
        self, passages: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Greedily factorize passages against the rest of the block.

        A factor is the longest word sequence at the cursor that also occurs elsewhere. A standard
        parse resumes at the factor's end and misses repeats that span that boundary, so the cursor
        instead resumes at the first window of ``min_words`` words not contained in the factor.

        Returns the passage, start and length of each factor with at least ``min_words`` words.
        """
        factors = [(passages[:0],) * 3]
        cursors = np.zeros(len(passages), np.int64)
        while len(passages):
            positions = self._first[passages] + cursors
            lengths = np.maximum(
                self._agreement(positions, -1), self._agreement(positions, 1)
            )
            is_long = lengths >= self._min_words
            factors.append((passages[is_long], cursors[is_long], lengths[is_long]))
            cursors = cursors + np.maximum(lengths - self._min_words, 0) + 1
            is_active = cursors + self._min_words <= self._words.counts[passages]
            passages = passages[is_active]
            cursors = cursors[is_active]
        return tuple(map(np.concatenate, zip(*factors)))

    def is_first_of_its_kind(
        self, passages: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Return True for exactly one occurrence of each distinct ``min_words``-word sequence."""
        return self._agreement(self._first[passages] + starts, -1) < self._min_words

    def _agreement(self, positions: np.ndarray, direction: int) -> np.ndarray:
        """Return each suffix's longest common prefix (LCP) length with its suffix array neighbor.

        Lengths are in words. ``direction`` is -1 for the previous suffix and 1 for the next.
        """
        neighbors = self._suffixes.take(self._order[positions] + direction, mode="clip")
        lengths = np.zeros(len(positions), np.int64)
        has_neighbor = neighbors != positions
        for level, rank in reversed(list(enumerate(self._ranks))):
            is_match = has_neighbor & (
                rank[positions + lengths] == rank[neighbors + lengths]
            )
            lengths += is_match * 2**level
        return lengths
