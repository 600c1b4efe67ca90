"""Read and write a shard of token IDs, stored as two little-endian files.

``<name>.ids`` contains only the documents' concatenated token IDs, so a trainer can memory-map it.
``<name>.index`` contains one displacement per document (see ``perfect_hash``), followed by one
``INDEX_ENTRY_DTYPE`` record per slot: the key's fingerprint and the offset and length of its IDs.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from showledger.llm import perfect_hash
from showledger.llm.arrays import lengths_to_offsets
from showledger.llm.perfect_hash import DISPLACEMENT
from showledger.toolkit.executors import resolve_arrow_file_system

INDEX_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("length", "<u4")]
)
# Reading across a gap of this many bytes is cheaper than another request to remote storage.
_GAP_BYTES = 1 << 16


@dataclass(frozen=True)
class Shard:
    """A token store manifest entry. Methods take the absolute URI of the store's directory."""

    name: str
    first_key: int
    n_docs: int
    n_tokens: int
    id_type: str

    @classmethod
    def write(
        cls, folder: str, chunks: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]]
    ) -> Shard:
        """Stream (ascending keys, lengths, IDs) chunks to files named uniquely per attempt."""
        name = f"shard-{uuid.uuid4().hex}"
        key_chunks = []
        length_chunks = []
        fs, path = resolve_arrow_file_system(folder)
        with fs.open_output_stream(f"{path}/{name}.ids") as ids_file:
            for keys, lengths, ids in chunks:
                ids_file.write(ids.tobytes())
                key_chunks.append(keys)
                length_chunks.append(lengths)
        keys = np.concatenate(key_chunks)
        lengths = np.concatenate(length_chunks)
        with fs.open_output_stream(f"{path}/{name}.index") as index_file:
            index_file.write(_serialize_index(keys, lengths))
        return cls(name, int(keys[0]), len(keys), int(lengths.sum()), ids.dtype.str)

    def locate(self, folder: str, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's offset and length using two index reads. Missing keys have length 0."""
        size = self.n_docs
        fingerprints = perfect_hash.compute_fingerprints(keys)
        with self._open(folder, "index") as index_file:
            buckets = perfect_hash.compute_buckets(fingerprints, size)
            displacements = _read_items(index_file, 0, DISPLACEMENT, buckets)
            slots = perfect_hash.compute_slots(fingerprints, displacements, size)
            entries = _read_items(
                index_file, size * DISPLACEMENT.itemsize, INDEX_ENTRY_DTYPE, slots
            )
        is_found = entries["fingerprint"] == fingerprints
        return entries["offset"], entries["length"].astype(np.int64) * is_found

    def ids(self, folder: str, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read and concatenate the token IDs of multiple documents."""
        itemsize = np.dtype(self.id_type).itemsize
        with self._open(folder, "ids") as ids_file:
            return np.frombuffer(
                _read(ids_file, offsets * itemsize, lengths * itemsize), self.id_type
            )

    def _open(self, folder: str, suffix: str) -> pa.NativeFile:
        fs, path = resolve_arrow_file_system(folder)
        return fs.open_input_file(f"{path}/{self.name}.{suffix}")


def _serialize_index(keys: np.ndarray, lengths: np.ndarray) -> bytes:
    size = len(keys)
    fingerprints = perfect_hash.compute_fingerprints(keys)
    displacements = perfect_hash.find_displacements(fingerprints)
    key_displacements = displacements[perfect_hash.compute_buckets(fingerprints, size)]
    entries = np.empty(size, INDEX_ENTRY_DTYPE)
    entries[perfect_hash.compute_slots(fingerprints, key_displacements, size)] = (
        np.rec.fromarrays(
            [fingerprints, lengths_to_offsets(lengths)[:-1], lengths], INDEX_ENTRY_DTYPE
        )
    )
    return displacements.tobytes() + entries.tobytes()


def _read_items(
    file: pa.NativeFile, base_offset: int, dtype: np.dtype, indices: np.ndarray
) -> np.ndarray:
    sizes = np.full(len(indices), dtype.itemsize)
    return np.frombuffer(
        _read(file, base_offset + indices * dtype.itemsize, sizes), dtype
    )


def _read(file: pa.NativeFile, starts: np.ndarray, sizes: np.ndarray) -> bytes:
    """Return byte ranges concatenated in input order, coalescing nearby ranges into one request.

    Any two ranges must be either identical or disjoint.
    """
    starts, ends = starts[sizes > 0], (starts + sizes)[sizes > 0]
    order = np.argsort(starts)
    chunks = [b""] * len(starts)
    split_points = np.flatnonzero(starts[order][1:] - ends[order][:-1] > _GAP_BYTES) + 1
    for group in filter(len, np.split(order, split_points)):
        block_start = starts[group[0]]
        block = file.read_at(ends[group[-1]] - block_start, block_start)
        for i in group:
            chunks[i] = block[starts[i] - block_start : ends[i] - block_start]
    return b"".join(chunks)
