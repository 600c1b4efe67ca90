"""Shingle sets, bottom-k sketches (Cohen and Kaplan, PODC 2007) and Jaccard similarity bounds."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from showledger.llm.arrays import is_run_start
from showledger.llm.words import WHITESPACE_LOWERCASE_RULE, Words

_PARITY_BITS_PER_SHINGLE = 2


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate matching settings.

    Two texts match if the Jaccard similarity of their shingle sets is at least ``min_percent``.
    A sketch holds the ``sketch_size`` smallest hashes of a set. Sketch estimates use a threshold
    relaxed from ``min_percent`` to keep the false negative probability below ``miss_chance``.
    """

    shingle_words: int = 5
    min_percent: int = 80
    sketch_size: int = 64
    miss_chance: float = 1e-9

    def __post_init__(self) -> None:
        if not (
            self.shingle_words > 0
            and 0 < self.min_percent <= 100
            and self.sketch_size > 0
        ):
            raise ValueError(f"{self} is out of range")

    @cached_property
    def min_shared(self) -> int:
        """Minimum number of shared hashes in a full union sketch, from the binomial tail."""
        k, p = self.sketch_size, self.min_percent / 100
        tails = accumulate(
            math.comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k)
        )
        return max(1, sum(tail <= self.miss_chance for tail in tails))

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct shingle hashes of each text.

        A text shorter than ``shingle_words`` has one shingle, or none if it has no words.
        """
        words = Words(texts, WHITESPACE_LOWERCASE_RULE)
        shingles = words.window_hashes(self.shingle_words)
        for start, end in pairwise(words.first.tolist()):
            if end - start >= self.shingle_words:
                sorted_hashes = np.sort(shingles[start : end - self.shingle_words + 1])
                yield sorted_hashes[is_run_start(sorted_hashes)]
            else:
                text_hash = [xxhash.xxh3_64_intdigest(words.hashes[start:end])] * (
                    end > start
                )
                yield np.array(text_hash, np.uint64).view(np.int64)

    def least_overlap(self, n_shingles: Column) -> Column:
        """Return the minimum sketch overlap between a set of this size and any matching set."""
        k = F.lit(self.sketch_size)
        estimate_bound = F.ceil(F.least(n_shingles, k) * self.min_shared / k)
        max_unshared = F.floor(n_shingles * 100 / self.min_percent) - n_shingles
        size_bound = F.least(
            F.ceil(n_shingles * self.min_percent / 100), k - max_unshared
        )
        return F.greatest(estimate_bound, size_bound)

    def estimate_passes(self, sketch: Column, other: Column) -> Column:
        """Check whether the estimated Jaccard similarity meets the relaxed threshold.

        The smallest hashes of two sketches are a random sample of the union of their sets.
        """
        union = F.slice(F.sort_array(F.array_union(sketch, other)), 1, self.sketch_size)
        shared = F.array_intersect(F.array_intersect(sketch, other), union)
        return F.size(shared) * self.sketch_size >= F.size(union) * self.min_shared

    def is_linked(self, shingles: Column, other: Column) -> Column:
        intersection_size = F.size(F.array_intersect(shingles, other)).cast("long")
        total_size = F.size(shingles).cast("long") + F.size(other)
        return (
            intersection_size * (100 + self.min_percent)
            >= total_size * self.min_percent
        )


def parity_width(n_shingles: int) -> int:
    """Return the parity bitmap size in bytes, a power of two that grows with the set size."""
    return max(8, (1 << (_PARITY_BITS_PER_SHINGLE * n_shingles).bit_length()) // 8)


def build_parity_bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap with one bit per hash bucket, set if the bucket's shingle count is odd.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric
    difference (Sandes, Teodoro and Melo, Information Systems 2020). This prunes pairs just below
    the threshold, which a sketch is too coarse to reject.
    """
    n_bits = 8 * parity_width(len(shingles))
    return np.packbits(
        np.bincount(shingles & n_bits - 1, minlength=n_bits) & 1
    ).tobytes()


def fold_parity_bitmap(bitmap: bytes, width: int) -> np.ndarray:
    """XOR-fold a parity bitmap down to ``width`` bytes, returned as 64-bit words."""
    return np.bitwise_xor.reduce(
        np.frombuffer(bitmap, np.uint64).reshape(-1, width // 8)
    )
