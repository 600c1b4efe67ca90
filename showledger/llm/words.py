"""Vectorized word splitting for batches of texts, without allocating a Python object per word."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from showledger.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    get_string_buffers,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)

_SPACE = ord(" ")
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


@dataclass(frozen=True)
class WordRule:
    """Word-splitting options: ASCII separators (a regex character class) and A-Z lowercasing."""

    separators: str
    lower_case: bool

    @cached_property
    def byte_table(self) -> bytes:
        """A ``bytes.translate`` table that lowercases if enabled, then maps separators to spaces."""
        table = bytes(range(256)).lower() if self.lower_case else bytes(range(256))
        return re.sub(f"[{self.separators}]".encode(), b" ", table)


WHITESPACE_RULE = WordRule(r"\x20\x09-\x0D", lower_case=False)
WHITESPACE_LOWERCASE_RULE = WordRule(WHITESPACE_RULE.separators, lower_case=True)
ALPHANUMERIC_RULE = WordRule(r"\x00-\x2F\x3A-\x60\x7B-\x7F", lower_case=True)


class Words:
    """The words in a batch of texts, indexed consecutively across texts. Null text has no words.

    Word i is ``data[starts[i]:ends[i]]``. Text t has ``counts[t]`` words, starting at ``first[t]``.
    """

    def __init__(self, texts: pa.Array, rule: WordRule):
        raw, offsets = get_string_buffers(texts)
        normalized = (
            np.insert(raw, offsets, _SPACE).tobytes().translate(rule.byte_table)
        )
        # Pad the buffer so that an eight-byte read from any offset in a word stays in bounds.
        self.data = np.frombuffer(normalized + b" " * 8, np.uint8)
        self.text_starts = offsets + np.arange(1, len(offsets) + 1)
        in_word = self.data != _SPACE
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over all of its bytes."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        prefixes = uint64_view[self.starts] & _LOW_BYTES[np.minimum(lengths, 8)]
        hashes = mix64(prefixes + lengths.view(np.uint64) * GOLDEN_RATIO_64)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunks = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTES[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunks)
            pending = pending[remaining > 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes

    def window_hashes(self, size: int) -> np.ndarray:
        """Return a signed hash of every ``size``-word window, including those that span texts."""
        hashes, covered = self.hashes, 1
        while covered < size:
            step = min(covered, size - covered)
            hashes = mix64(hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:])
            covered = covered + step
        return hashes.view(np.int64)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``size``-word window within a text."""
        counts = np.maximum(self.counts - size + 1, 0)
        return lengths_to_parent_indices(counts), concat_ranges(self.first[:-1], counts)

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        return np.diff(lengths_to_offsets(values)[self.first])

    def take(self, indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices as a binary array."""
        return to_binary_array(self.data, np.append(self._edges, len(self.data))).take(
            2 * indices
        )

    def phrases(self, start_indices: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Return each range of words as a string, joined by single spaces."""
        text, offsets = self._single_spaced
        starts = offsets[start_indices]
        bounds = zip(
            starts.tolist(),
            np.maximum(offsets[start_indices + counts] - 1, starts).tolist(),
        )
        return pa.array([text[start:end] for start, end in bounds], pa.binary()).view(
            pa.string()
        )

    @cached_property
    def _single_spaced(self) -> tuple[bytes, np.ndarray]:
        keep_mask = self.data != _SPACE
        keep_mask[self.ends] = True
        return self.data[keep_mask].tobytes(), lengths_to_offsets(
            self.ends - self.starts + 1
        )
