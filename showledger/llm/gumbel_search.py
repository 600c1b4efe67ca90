"""Sample lattice paths without replacement (Kool, van Hoof and Welling, ICML 2019).

The Gumbel-top-k trick adds Gumbel noise to every path's log-probability and takes the top k. An A*
search finds these paths without enumerating all of them. A *hypothesis* represents all paths with
a given prefix, and its *key* is their maximum perturbed score: a Gumbel variable located at their
total log-probability, truncated at the parent's key. This heuristic is exact, so the best
hypothesis is expanded directly to its best path, and the alternative branches along that path are
added to the frontier.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from showledger.llm.arrays import (
    to_list_array,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from showledger.llm.lattice import Lattice, uniform
from showledger.llm.pieces import NO_PIECE

# Double-precision Gumbel noise spans about 40, so a branch this much lower in log-probability can
# never score highest.
_PRUNING_MARGIN = 64
# Cumulative sums over a batch use fixed point, so one text cannot affect another's rounding.
_UNIT = 2.0**32


class Draw(NamedTuple):
    """One sampled segmentation for each of the ``texts`` that was not yet exhausted."""

    texts: np.ndarray
    ids: pa.ListArray
    log_probs: np.ndarray


class _Hypotheses(NamedTuple):
    """Path prefixes, each matching draw ``source`` up to position ``place``, then ``piece``."""

    text: np.ndarray
    source: np.ndarray
    place: np.ndarray
    piece: np.ndarray
    log_prob: np.ndarray
    key: np.ndarray

    def take(self, index: np.ndarray) -> _Hypotheses:
        return _Hypotheses(*(column[index] for column in self))


class GumbelSearch:
    """Run one independent search per text in a lattice, vectorized across the batch."""

    def __init__(self, lattice: Lattice, seeds: np.ndarray):
        self._lattice = lattice
        self._streams = mix64(seeds)
        self._log_totals = lattice.log_totals()
        self._paths: list[np.ndarray] = []
        n_texts = len(seeds)
        unset = np.full(n_texts, NO_PIECE)
        keys = _sample_gumbel(self._streams, np.zeros(n_texts, np.int64))
        roots = (
            np.arange(n_texts),
            unset,
            lattice.bounds[:-1],
            unset,
            np.zeros(n_texts),
            keys,
        )
        self._frontier = _Hypotheses(*roots)

    def draw(self) -> Draw:
        """Return the path with the next highest perturbed score for each text."""
        lattice, best = self._lattice, self._pop()
        has_branch = best.piece != NO_PIECE
        starts = lattice.bounds[1:].copy()
        starts[best.text] = best.place + has_branch * lattice.pieces.lengths[best.piece]
        path, log_probs = lattice.walk(starts, self._next_streams())
        self._push(self._turns_not_taken(best, path, log_probs))

        path[best.place[has_branch]] = best.piece[has_branch]
        for source, source_path in enumerate(self._paths):
            children = best.take(best.source == source)
            prefix = concat_ranges(
                lattice.bounds[children.text],
                children.place - lattice.bounds[children.text],
            )
            path[prefix] = source_path[prefix]
        self._paths.append(path)

        positions = np.flatnonzero(path != NO_PIECE)
        ids = path[positions]
        counts = np.diff(np.searchsorted(positions, lattice.bounds))[best.text]
        scores = np.bincount(
            lengths_to_parent_indices(counts), lattice.scores.take(ids), len(counts)
        )
        log_probs = np.minimum(scores - self._log_totals[best.text], 0)
        return Draw(best.text, to_list_array(ids, counts), log_probs)

    def log_inclusion(self, draw: Draw) -> np.ndarray:
        """Return each path's log-probability of exceeding the highest unsampled key."""
        margin = draw.log_probs - self._best_keys()[draw.texts]
        exact = np.log(
            -np.expm1(-np.exp(np.clip(margin, -_PRUNING_MARGIN, _PRUNING_MARGIN)))
        )
        return np.where(margin < -_PRUNING_MARGIN, margin, exact)

    def _turns_not_taken(
        self, parents: _Hypotheses, path: np.ndarray, log_probs: np.ndarray
    ) -> _Hypotheses:
        bounds = self._lattice.bounds
        visited = np.flatnonzero(path != NO_PIECE)
        surprisal = lengths_to_offsets((log_probs[visited] * -_UNIT).astype(np.int64))
        start, end = (
            np.searchsorted(visited, bounds[parents.text + side]) for side in (0, 1)
        )
        end = np.minimum(
            end,
            np.searchsorted(surprisal, surprisal[start] + int(_PRUNING_MARGIN * _UNIT)),
        )
        steps = concat_ranges(start, end - start)
        parent_indices = lengths_to_parent_indices(end - start)

        index, piece, log_prob = self._lattice.steps_from(visited[steps])
        branches = np.flatnonzero(piece != path[visited[steps[index]]])
        step = steps[index[branches]]
        parent = parent_indices[index[branches]]
        piece = piece[branches]
        text = parents.text[parent]
        position = visited[step]
        prefix_log_prob = (
            parents.log_prob[parent]
            - (surprisal[step] - surprisal[start[parent]]) / _UNIT
        )
        log_prob = prefix_log_prob + log_prob[branches]
        noise = _sample_gumbel(
            self._next_streams()[text], (position - bounds[text]) << 24 | piece
        )
        key = -np.logaddexp(-parents.key[parent], -(log_prob + noise))
        return _Hypotheses(
            text, np.full(len(text), len(self._paths)), position, piece, log_prob, key
        )

    def _best_keys(self) -> np.ndarray:
        keys = np.full(len(self._streams), -np.inf)
        np.maximum.at(keys, self._frontier.text, self._frontier.key)
        return keys

    def _pop(self) -> _Hypotheses:
        frontier = self._frontier
        best = np.flatnonzero(frontier.key == self._best_keys()[frontier.text])
        best = best[np.unique(frontier.text[best], return_index=True)[1]]
        self._frontier = frontier.take(np.delete(np.arange(len(frontier.key)), best))
        return frontier.take(best)

    def _push(self, hypotheses: _Hypotheses) -> None:
        self._frontier = _Hypotheses(
            *map(np.concatenate, zip(self._frontier, hypotheses))
        )

    def _next_streams(self) -> np.ndarray:
        self._streams = mix64(~self._streams)
        return self._streams


def _sample_gumbel(streams: np.ndarray, counters: np.ndarray) -> np.ndarray:
    return -np.log(-np.log(uniform(streams, counters)))
