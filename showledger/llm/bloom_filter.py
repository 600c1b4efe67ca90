"""A size-bounded Bloom filter, built with Spark and queried with NumPy."""

from __future__ import annotations

from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 32 MB cap. Exceeding capacity raises the false positive rate but never causes false negatives.
_MAX_CELLS = 1 << 22
_CELLS_PER_HASH = 8
_BIT_SHIFTS = (40, 46, 52, 58)


class BloomFilter:
    """Blocked Bloom filter: low hash bits select a 64-bit cell, high bits select 4 bits in it."""

    def __init__(self, df: DataFrame, column: str):
        n_cells = min(1 << (_CELLS_PER_HASH * df.count()).bit_length(), _MAX_CELLS)
        value, one = F.col(column), F.lit(1).cast("long")
        positions = (
            F.shiftright(value, shift).bitwiseAND(63).cast("int")
            for shift in _BIT_SHIFTS
        )
        masks = (F.call_function("shiftleft", one, position) for position in positions)
        bits = reduce(lambda left, right: left.bitwiseOR(right), masks)
        nonzero_cells = (
            df.groupBy(value.bitwiseAND(n_cells - 1)).agg(F.bit_or(bits)).toArrow()
        )
        self._cells = np.zeros(n_cells, np.int64)
        self._cells[nonzero_cells[0].to_numpy()] = nonzero_cells[1].to_numpy()

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the set."""
        cells = self._cells[hashes & len(self._cells) - 1]
        candidates = np.flatnonzero(cells != 0)
        bits = reduce(
            or_, (1 << (hashes[candidates] >> shift & 63) for shift in _BIT_SHIFTS)
        )
        return candidates[cells[candidates] & bits == bits]
