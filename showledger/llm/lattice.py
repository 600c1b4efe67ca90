"""A lattice of all subword segmentations of a batch of texts, with transition probabilities."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from showledger.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    get_string_buffers,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from showledger.llm.pieces import NO_PIECE, STOP_BYTE, SentencePieceVocab

# All words are processed together one byte at a time, so one very long word would stall the batch.
_MAX_WORD_BYTES = 512


def uniform(streams: np.ndarray, counters: np.ndarray) -> np.ndarray:
    """Return deterministic, counter-based random numbers in the open interval (0, 1)."""
    bits = mix64(streams + counters.view(np.uint64) * GOLDEN_RATIO_64) >> 12
    return (bits.view(np.int64) + 0.5) * 2.0**-52


class Lattice:
    """A probability distribution over the segmentations of each text.

    A segmentation's probability is proportional to the product of its piece probabilities raised
    to the power ``alpha``.

    *Positions* are byte offsets into the concatenated texts; text t spans ``bounds[t]`` to
    ``bounds[t + 1]``. Texts are split into *words* at boundaries that no piece spans, or every 512
    bytes if there is no such boundary. Identical words share their *nodes* (one per byte plus an
    end node), so the cost of building the lattice scales with the distinct words.
    """

    def __init__(self, vocab: SentencePieceVocab, texts: pa.Array, alpha: float):
        self.pieces = vocab
        self.scores = alpha * vocab.log_probs
        data, offsets = get_string_buffers(texts)
        has_text = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][has_text], ord(" "))
        self.bounds = offsets + lengths_to_offsets(has_text)

        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~vocab.joins.ravel().take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[self.bounds] = True
        self._cuts = _split_long_words(np.flatnonzero(is_boundary), data)
        self._word_texts = lengths_to_parent_indices(
            np.diff(np.searchsorted(self._cuts, self.bounds))
        )

        words = pc.dictionary_encode(to_binary_array(data, self._cuts))
        word_bytes, offsets = get_string_buffers(words.dictionary)
        first_nodes = offsets[:-1] + np.arange(len(offsets) - 1)
        sizes = np.diff(offsets)
        word_bytes = np.insert(word_bytes, offsets[1:], STOP_BYTE)
        self._word_nodes = first_nodes[words.indices.to_numpy()]
        self._is_inner = word_bytes != STOP_BYTE
        self._longest = vocab.longest_matches(word_bytes)
        self._log_rest = np.zeros(len(word_bytes))
        self._sum_backwards(first_nodes + sizes, sizes)

    def log_totals(self) -> np.ndarray:
        """Return each text's log normalizer: the log of the total weight of its segmentations."""
        return np.bincount(
            self._word_texts, self._log_rest[self._word_nodes], len(self.bounds) - 1
        )

    def steps_from(
        self, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the index into ``positions``, piece and log-probability of each outgoing edge."""
        words = np.searchsorted(self._cuts, positions, side="right") - 1
        nodes = self._word_nodes[words] + positions - self._cuts[words]
        index, pieces, weights = map(np.concatenate, zip(*self._edges(nodes)))
        return index, pieces, weights - self._log_rest[nodes[index]]

    def walk(
        self, starts: np.ndarray, streams: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample a path from each text's position in ``starts`` to its end, vectorized over words.

        Returns, for each position, the piece that starts there (if any) and its transition
        log-probability.
        """
        path = np.full(self.bounds[-1], NO_PIECE, np.int32)
        log_probs = np.empty(self.bounds[-1])
        positions = np.maximum(self._cuts[:-1], starts[self._word_texts])
        nodes = self._word_nodes + positions - self._cuts[:-1]
        streams = (streams - self.bounds[:-1].view(np.uint64) * GOLDEN_RATIO_64)[
            self._word_texts
        ]
        active = np.flatnonzero(positions < self._cuts[1:])
        while len(active):
            positions = positions[active]
            nodes = nodes[active]
            streams = streams[active]
            pieces, log_probs[positions] = self._draw(
                nodes, uniform(streams, positions)
            )
            path[positions], lengths = pieces, self.pieces.lengths[pieces]
            positions = positions + lengths
            nodes = nodes + lengths
            active = np.flatnonzero(self._is_inner[nodes])
        return path, log_probs

    def _draw(
        self, nodes: np.ndarray, uniforms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pick one piece per node by inverse transform sampling, from longest to shortest."""
        pieces = self._longest[nodes]
        log_probs = self._weights(nodes, pieces) - self._log_rest[nodes]
        uniforms -= np.exp(log_probs)
        pending = np.flatnonzero(uniforms > 0)
        while len(pending := pending[self.pieces.shorter[pieces[pending]] != NO_PIECE]):
            pending_nodes = nodes[pending]
            shorter = self.pieces.shorter[pieces[pending]]
            pieces[pending] = shorter
            log_probs[pending] = edge_log_probs = (
                self._weights(pending_nodes, shorter) - self._log_rest[pending_nodes]
            )
            uniforms[pending] = remaining = uniforms[pending] - np.exp(edge_log_probs)
            pending = pending[remaining > 0]
        return pieces, log_probs

    def _sum_backwards(self, nodes: np.ndarray, remaining: np.ndarray) -> None:
        """Run the backward pass: log-sum the path weights from each node to the end of its word."""
        while len(nodes):
            nodes, remaining = nodes - 1, remaining - 1
            (_, _, total), *shorter_edges = self._edges(nodes)
            for index, _, weights in shorter_edges:
                acc = total[index]
                total[index] = np.maximum(acc, weights) + np.log1p(
                    np.exp(-abs(acc - weights))
                )
            self._log_rest[nodes] = total
            nodes = nodes[remaining > 0]
            remaining = remaining[remaining > 0]

    def _edges(
        self, nodes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the index into ``nodes``, piece and log weight of outgoing edges, longest first."""
        index = np.arange(len(nodes))
        pieces = self._longest[nodes]
        while True:
            yield index, pieces, self._weights(nodes[index], pieces)
            pieces = self.pieces.shorter[pieces]
            active = np.flatnonzero(pieces != NO_PIECE)
            if not len(active):
                return
            index, pieces = index[active], pieces[active]

    def _weights(self, nodes: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        return self.scores[pieces] + self._log_rest[nodes + self.pieces.lengths[pieces]]


def _split_long_words(boundaries: np.ndarray, data: np.ndarray) -> np.ndarray:
    long_words = np.flatnonzero(np.diff(boundaries) > _MAX_WORD_BYTES)
    counts = (
        boundaries[long_words + 1] - boundaries[long_words] - 1
    ) // _MAX_WORD_BYTES
    words = np.repeat(long_words, counts)
    splits = boundaries[words] + _MAX_WORD_BYTES * concat_ranges(
        np.ones_like(long_words), counts
    )
    for _ in range(3):
        splits -= (
            data[splits] >> 6 == 0b10
        )  # Move back to the first byte of the UTF-8 character.
    return np.insert(boundaries, words + 1, splits)
