"""Apply vectorized functions to Arrow batches in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from showledger.toolkit.executors import share_library

Columns = Mapping[str, Any]

# Intermediate arrays are tens of times larger than the text and are fastest within the CPU cache.
SLICE_BYTES = 1 << 20


def map_text_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    column: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to slices of whole rows, each with about ``slice_bytes`` in ``column``."""

    def process_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_slice in text_slices(batch[column], slice_bytes):
                yield func(batch[row_slice])

    return map_batches(df, process_slices, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields lists or arrays keyed by column name.

    Missing columns are filled with nulls.
    """
    share_library(df.sparkSession.sparkContext)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: (_to_record_batch(c, arrow_schema) for c in func(batches)),
        schema,
    )


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    return slices_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), slice_bytes)


def slices_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split a sequence into slices that exceed ``limit`` by less than their last item's size."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return [slice(start, stop) for start, stop in pairwise([*starts, len(sizes)])]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer ``key`` so that no group is split across batches.

    This allows processing many small groups per call. The caller must bound the group size.
    """
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        keys = batch[key].to_numpy()
        bounds = np.concatenate(
            [[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]]
        )
        rows_per_slice = max(1, slice_bytes * len(keys) // max(1, batch.nbytes))
        *full_slices, last_slice = slices_by_size(np.diff(bounds), rows_per_slice)
        yield from (
            batch[bounds[part.start] : bounds[part.stop]] for part in full_slices
        )
        pending = [batch[bounds[last_slice.start] :]]
    yield from pending


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    nulls = pa.nulls(len(next(iter(columns.values()))))

    def to_array(values: Any, dtype: pa.DataType) -> pa.Array:
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    return pa.record_batch(
        [to_array(columns.get(c.name, nulls), c.type) for c in schema], schema
    )
