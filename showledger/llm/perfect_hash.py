"""Hash-and-displace minimal perfect hashing (Belazzougui, Botelho and Dietzfelbinger, ESA 2009).

The n keys are hashed into n buckets. Each bucket stores one *displacement*: the seed of a second
hash that maps its keys to free slots or, for a single key, the bitwise complement of its slot.
"""

from __future__ import annotations

import numpy as np

from showledger.llm.arrays import GOLDEN_RATIO_64, mix64

DISPLACEMENT = np.dtype("<i4")


def compute_fingerprints(keys: np.ndarray) -> np.ndarray:
    """Hash 64-bit keys to collision-free fingerprints, so lookups have no false positives."""
    return mix64(keys)


def compute_buckets(fingerprints: np.ndarray, size: int) -> np.ndarray:
    return (fingerprints % size).astype(np.int64)


def compute_slots(
    fingerprints: np.ndarray, displacements: np.ndarray, size: int
) -> np.ndarray:
    """Return the slot of each fingerprint, given its bucket's displacement."""
    rehashed = mix64(fingerprints + displacements.astype(np.uint64) * GOLDEN_RATIO_64)
    return np.where(displacements < 0, ~displacements, compute_buckets(rehashed, size))


def find_displacements(fingerprints: np.ndarray) -> np.ndarray:
    """Find displacements that map every fingerprint to a unique slot, largest buckets first."""
    size = len(fingerprints)
    if len(np.unique(fingerprints)) < size:
        raise ValueError("Keys must be distinct")
    buckets = compute_buckets(fingerprints, size)
    bucket_sizes = np.bincount(buckets, minlength=size)
    bucket_order = np.argsort(buckets, kind="stable")
    displacements = np.zeros(size, DISPLACEMENT)
    is_occupied = np.zeros(size, bool)

    for bucket_size in range(bucket_sizes.max(), 1, -1):
        pending = bucket_order[
            bucket_sizes[buckets[bucket_order]] == bucket_size
        ].reshape(-1, bucket_size)
        while len(pending):
            slots = compute_slots(
                fingerprints[pending], displacements[buckets[pending]], size
            )
            is_first_occurrence = np.zeros(slots.size, bool)
            is_first_occurrence[np.unique(slots, return_index=True)[1]] = True
            is_collision_free = (
                is_first_occurrence.reshape(slots.shape) & ~is_occupied[slots]
            ).all(axis=1)
            is_occupied[slots[is_collision_free]] = True
            pending = pending[~is_collision_free]
            displacements[buckets[pending[:, 0]]] += 1

    displacements[bucket_sizes == 1] = ~np.flatnonzero(~is_occupied)
    return displacements
