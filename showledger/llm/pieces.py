"""Array-backed SentencePiece vocabulary for vectorized matching and decoding."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from showledger.llm.arrays import get_string_buffers

NO_PIECE = -1
# Sentinel byte that never occurs in UTF-8, so it terminates every match.
STOP_BYTE = 0xFF

_SPACE_MARK = "▁"


class SentencePieceVocab:
    """Vocabulary of a model with byte fallback, a leading space and no other normalization.

    These arrays are indexed by piece id: ``lengths`` (in bytes), ``log_probs`` and ``shorter`` (the
    longest piece that is a proper prefix). A BPE model ranks its pieces but has no probabilities,
    so they are derived from rank using Zipf's law. ``joins[a, b]`` is true if any piece contains
    byte a immediately followed by byte b.
    """

    def __init__(self, model_proto: bytes):
        model = SentencePieceProcessor(model_proto=model_proto)
        ids = range(model.get_piece_size())
        self._byte_pieces = np.array([i for i in ids if model.is_byte(i)], np.int32)
        if len(self._byte_pieces) != 256 or model.normalize("Aﬁ  ") != "▁Aﬁ▁▁":
            raise ValueError(
                "Expected byte fallback, a leading space and no other normalization"
            )

        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_pieces = {
            model.id_to_piece(i).replace(_SPACE_MARK, " ").encode(): i
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        surfaces = {i: surface for surface, i in normal_pieces.items()}
        surfaces |= {i: bytes([byte]) for byte, i in enumerate(self._byte_pieces)}
        self._surfaces = pa.array(
            [surfaces.get(i, b"") for i in ids], pa.large_binary()
        )
        self.lengths = np.diff(get_string_buffers(self._surfaces)[1])

        weights = np.full(len(ids), 1 / len(ids))
        weights[list(normal_pieces.values())] = 1 / np.arange(1, len(normal_pieces) + 1)
        self.log_probs = np.log(weights / weights.sum())

        self.shorter = np.full(len(ids), NO_PIECE)
        self.joins = np.zeros((256, 256), bool)
        for surface, i in normal_pieces.items():
            prefixes = (surface[:end] for end in range(len(surface) - 1, 0, -1))
            self.shorter[i] = next(
                (normal_pieces[p] for p in prefixes if p in normal_pieces), NO_PIECE
            )
            self.joins[list(surface[:-1]), list(surface[1:])] = True
        self._build_trie(normal_pieces)

    def longest_matches(self, data: np.ndarray) -> np.ndarray:
        """Return the id of the longest piece at each byte offset, falling back to the byte piece.

        ``data`` must end with ``STOP_BYTE``.
        """
        longest_ids = self._byte_pieces[data].astype(np.int64)
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        while len(starts):
            children = self._children.take(
                self._bases[nodes] + data[starts], mode="clip"
            )
            active = np.flatnonzero(self._parents[children] == nodes)
            starts = starts[active]
            nodes = children[active]
            data = data[1:]
            terminal = np.flatnonzero(self._ends[nodes] != NO_PIECE)
            longest_ids[starts[terminal]] = self._ends[nodes[terminal]]
        return longest_ids

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, replacing invalid UTF-8 with U+FFFD."""
        data, offsets = get_string_buffers(self._surfaces.take(ids.flatten()))
        ends = offsets[np.cumsum(ids.value_lengths().fill_null(0).to_numpy())].tolist()
        raw_bytes = data.tobytes()
        texts = [
            raw_bytes[start:end].removeprefix(b" ")
            for start, end in zip([0, *ends], ends)
        ]
        is_null = ids.is_null().to_numpy(zero_copy_only=False)
        return pa.array(
            [t.decode(errors="replace") for t in texts], pa.string(), mask=is_null
        )

    def _build_trie(self, pieces: dict[bytes, int]) -> None:
        """Build an array-backed trie over the pieces.

        A node's child is ``_children[_bases[node] + byte]``, valid if ``_parents[child] == node``.
        """
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        transitions = defaultdict(dict)
        for prefix in prefixes[1:]:
            transitions[nodes[prefix[:-1]]][prefix[-1]] = nodes[prefix]
        # The root is never a child, so it pads the gaps and both ends to catch invalid lookups.
        self._bases, children = np.zeros(len(nodes), np.int64), [0]
        for node, edges in transitions.items():
            self._bases[node] = len(children) - min(edges)
            children += [
                edges.get(byte, 0) for byte in range(min(edges), max(edges) + 1)
            ]
        self._children = np.array([*children, 0])
        self._parents = np.array(
            [nodes[prefix[:-1]] if prefix else -1 for prefix in prefixes]
        )
        self._ends = np.array([pieces.get(prefix, NO_PIECE) for prefix in prefixes])
