"""Remove long repeated word sequences using relative Lempel-Ziv parsing.

Parsing every document against the entire corpus would be quadratic, so an index narrows the search
to the reference blocks that could contain a long factor:

1. The *anchor* of a ``min_words``-word window is the minimum hash of its shorter n-grams (its
   minimizer), so equal windows have equal anchors. Adjacent windows that share an anchor form a
   *passage*.
2. Passages with a unique anchor are skipped. The rest are grouped by anchor into reference blocks
   of bounded size, and each is factorized against its block (see ``reference_block``).
3. Skewed anchors are salted across several blocks. Each of these blocks emits its deduplicated
   windows, which are regrouped in the next pass, until no anchor needs to be split.

Hashes are only used to partition passages; factors are matched on the actual words, so the result
is exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showledger.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    get_string_buffers,
    lengths_to_offsets,
    is_run_start,
    lengths_to_parent_indices,
    concat_ranges,
)
from showledger.llm.batches import Columns, map_batches, map_text_slices, rebatch_by_key
from showledger.llm.identity import ROW_KEY, ROW_KEY_SCHEMA, select_keyed_text
from showledger.llm.reference_block import ReferenceBlock
from showledger.llm.words import WHITESPACE_RULE, Words
from showledger.toolkit.checkpoints import CheckpointFn, checkpointed, scratch_tables
from showledger.toolkit.frames import filter_not_null, union_by_name

_SPAN_SCHEMA = f"{ROW_KEY_SCHEMA}, start int, length int"
_ANCHORED_SPAN_SCHEMA = f"{_SPAN_SCHEMA}, anchor long, recurs boolean"
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, spans array<struct<start int, length int>>, "
    "text string"
)
_WINDOWS_PER_PASSAGE = 128


def remove_repeated_spans(
    docs: DataFrame, min_words: int = 35, passages_per_anchor: int = 1024
) -> DataFrame:
    """Remove all occurrences, including the first, of any repeated ``min_words``-word sequence.

    Words are split on ASCII whitespace. Duplicates are detected in the original input, both within
    and across documents. ``passages_per_anchor`` controls block size and never affects the result.

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans``
    (zero-based, in words), and the ``text`` without those spans and their trailing whitespace. Null
    text has no words and is returned as an empty string. IDs may be null or non-unique, and
    duplicate rows count as repeats of each other. Other columns are ignored.
    """
    if min_words < 1 or passages_per_anchor < 4:
        raise ValueError(
            "A run needs at least one word, and a block at least four passages"
        )
    docs = select_keyed_text(docs)
    with scratch_tables(docs.sparkSession) as checkpoint:
        anchor_index = checkpoint(
            map_text_slices(
                docs, partial(_anchored_passages, min_words), _ANCHORED_SPAN_SCHEMA
            )
        )
        candidates = checkpoint(
            _group_spans_by_row(
                _assign_passage_blocks(anchor_index, passages_per_anchor, checkpoint),
                "block",
                "is_split",
            )
        )
        schema = f"{_SPAN_SCHEMA}, block long, is_split boolean, text string"
        passages = map_text_slices(
            docs.join(candidates, ROW_KEY), _passage_texts, schema
        )

        factors = []
        while True:
            blocks = passages.repartition("block").sortWithinPartitions("block")
            parsed = map_batches(
                blocks,
                partial(_factorize_passages, min_words),
                f"{_ANCHORED_SPAN_SCHEMA}, text string",
            )
            parsed = checkpoint(parsed)
            factors.append(parsed.filter(F.isnull("anchor")))
            if (unresolved := filter_not_null(parsed, "anchor")).isEmpty():
                break
            passages = _assign_passage_blocks(
                unresolved, passages_per_anchor, checkpoint
            )
        spans = checkpointed(_group_spans_by_row(union_by_name(factors)))
    return map_text_slices(
        docs.join(spans, ROW_KEY, "left"), _remove_spans, _RESULT_SCHEMA
    )


def _assign_passage_blocks(
    passages: DataFrame, passages_per_anchor: int, checkpoint: CheckpointFn
) -> DataFrame:
    """Filter to passages that may contain a repeat and assign each a ``block`` key."""
    # Checkpoint so that the join reads two plain shuffles and Spark can split skewed anchors.
    repeated_anchors = checkpoint(
        passages.groupBy("anchor")
        .agg(F.count("*").alias("count"), F.max("recurs").alias("recurs"))
        .filter((F.col("count") > 1) | F.col("recurs"))
        .select("anchor", F.ceil(F.col("count") / passages_per_anchor).alias("blocks"))
    )
    salt = F.pmod(F.xxhash64(*ROW_KEY, "start", "blocks"), F.col("blocks"))
    return (
        passages.join(repeated_anchors, "anchor")
        .withColumns(
            {"block": F.xxhash64("anchor", salt), "is_split": F.col("blocks") > 1}
        )
        .drop("anchor", "recurs", "blocks")
    )


def _group_spans_by_row(spans: DataFrame, *extra_columns: str) -> DataFrame:
    span = F.struct("start", "length", *extra_columns)
    return spans.groupBy(*ROW_KEY).agg(F.collect_set(span).alias("places"))


def _flatten_spans(batch: pa.RecordBatch) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Flatten the output of ``_group_spans_by_row`` into each span's row index and fields."""
    spans = batch["places"].flatten()
    fields = {name: np.asarray(spans.field(name)) for name in spans.type.names}
    return (
        lengths_to_parent_indices(
            batch["places"].value_lengths().fill_null(0).to_numpy()
        ),
        fields,
    )


def _take_row_keys(batch: pa.RecordBatch, rows: np.ndarray) -> dict[str, pa.Array]:
    return {name: batch[name].take(rows) for name in ROW_KEY}


def _anchored_passages(min_words: int, batch: pa.RecordBatch) -> Columns:
    words = Words(batch["text"], WHITESPACE_RULE)
    rows, windows = words.windows(min_words)
    covered = min_words // 3 + 1
    min_hashes = hashes = words.window_hashes(covered)
    for width in (1 << level for level in range(min_words.bit_length())):
        if step := min(width, min_words - covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
    anchors = min_hashes[windows]

    run_starts = np.flatnonzero(is_run_start(anchors, rows))
    passages_per_run = -(
        -np.diff(run_starts, append=len(windows)) // _WINDOWS_PER_PASSAGE
    )
    passage_starts = np.repeat(
        run_starts, passages_per_run
    ) + _WINDOWS_PER_PASSAGE * concat_ranges(
        np.zeros_like(run_starts), passages_per_run
    )
    # If the anchor is unchanged after its n-gram leaves the window, that n-gram occurs twice and
    # the passage may contain an internal repeat.
    recurring_windows = np.flatnonzero(
        (hashes[windows] == anchors)[:-1] & (anchors[1:] == anchors[:-1])
    )
    recurs = np.zeros(len(passage_starts), bool)
    recurs[np.searchsorted(passage_starts, recurring_windows, side="right") - 1] = True
    return _take_row_keys(batch, rows[passage_starts]) | {
        "start": windows[passage_starts] - words.first[rows[passage_starts]],
        "length": np.diff(passage_starts, append=len(windows)) + min_words - 1,
        "anchor": anchors[passage_starts],
        "recurs": recurs,
    }


def _passage_texts(batch: pa.RecordBatch) -> Columns:
    # Duplicate rows share the same spans and blocks, so keeping two copies is enough.
    is_first = is_run_start(*(batch[name].to_numpy() for name in ROW_KEY))
    batch = batch.filter(is_first | np.roll(is_first, 1))
    words, (rows, spans) = Words(batch["text"], WHITESPACE_RULE), _flatten_spans(batch)
    texts = words.phrases(words.first[rows] + spans["start"], spans["length"])
    return _take_row_keys(batch, rows) | spans | {"text": texts}


def _factorize_passages(
    min_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield each passage's long factors, plus windows for the next pass with ``anchor`` set."""
    for batch in rebatch_by_key(batches, "block"):
        encoded = pc.dictionary_encode(batch["text"])
        starts = batch["start"].to_numpy()
        row_to_passage = encoded.indices.to_numpy()
        _, passage_to_row, counts = np.unique(
            row_to_passage, return_index=True, return_counts=True
        )
        words = Words(encoded.dictionary, WHITESPACE_RULE)
        block = ReferenceBlock(words, min_words)

        # The block is deduplicated, so emit each duplicate passage as one full-length factor.
        rows = np.flatnonzero(counts[row_to_passage] > 1)
        yield _take_row_keys(batch, rows) | {
            "start": starts[rows],
            "length": batch["length"].take(rows),
        }

        passages, offsets, lengths = block.long_factors(np.flatnonzero(counts == 1))
        rows = passage_to_row[passages]
        yield _take_row_keys(batch, rows) | {
            "start": starts[rows] + offsets,
            "length": lengths,
        }

        is_split = batch["is_split"].to_numpy(zero_copy_only=False)[passage_to_row]
        if is_split.any():
            passages, windows = words.windows(min_words)
            offsets = windows - words.first[passages]
            emit_mask = is_split[passages] & block.is_first_of_its_kind(
                passages, offsets
            )
            rows = passage_to_row[passages[emit_mask]]
            windows = windows[emit_mask]
            yield _take_row_keys(batch, rows) | {
                "start": starts[rows] + offsets[emit_mask],
                "length": np.full(len(rows), min_words),
                "anchor": words.window_hashes(min_words)[windows],
                "recurs": np.zeros(len(rows), bool),
                "text": words.phrases(windows, min_words),
            }


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    words, (rows, spans) = Words(batch["text"], WHITESPACE_RULE), _flatten_spans(batch)
    starts = words.first[rows] + spans["start"]
    order = np.argsort(starts)
    rows, starts = rows[order], starts[order]
    max_ends = np.maximum.accumulate(starts + spans["length"][order])
    is_new_span = is_run_start(rows) | (starts > np.roll(max_ends, 1))
    rows, starts, ends = (
        rows[is_new_span],
        starts[is_new_span],
        max_ends[np.roll(is_new_span, -1)],
    )

    data, offsets = get_string_buffers(batch["text"])
    shift = words.text_starts[rows] - offsets[rows]
    byte_starts = words.starts[starts] - shift
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends] - shift, offsets[rows + 1]
    )
    segment_lengths = np.diff(
        np.column_stack([byte_starts, byte_ends]).ravel(), prepend=0, append=len(data)
    )
    retained_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]

    def sum_per_row(values: np.ndarray | None) -> np.ndarray:
        return np.bincount(rows, values, len(batch)).astype(np.int64)

    merged_spans = to_struct_array(
        {"start": starts - words.first[rows], "length": ends - starts}
    )
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "n_removed": sum_per_row(ends - starts),
        "spans": to_list_array(merged_spans, sum_per_row(None)),
        "text": to_binary_array(
            retained_bytes,
            offsets - lengths_to_offsets(sum_per_row(byte_ends - byte_starts)),
        ),
    }
