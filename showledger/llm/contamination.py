"""Detect benchmark contamination with a prefix-filtered set join (Xiao et al., WWW 2008).

A *probe* is a window of a benchmark item, represented as a set of shingles with their offsets. Text
that contains all but m of them must contain at least one of any m + 1, so only each probe's m + 1
rarest shingles are joined with the corpus. A common phrase therefore becomes a join key only if a
probe has no rarer shingles.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showledger.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_parent_indices,
    concat_ranges,
)
from showledger.llm.batches import Columns, map_text_slices
from showledger.llm.bloom_filter import BloomFilter
from showledger.llm.identity import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    select_keyed_text,
    nest_with_row_key,
)
from showledger.llm.words import ALPHANUMERIC_RULE, Words
from showledger.toolkit.checkpoints import CheckpointFn, checkpointed, scratch_tables

_PROBE_SCHEMA = (
    "item_id string, probe string, length int, size int, shingles array<long>"
)
_OCCURRENCE_SCHEMA = (
    f"{ROW_KEY_SCHEMA}, doc_id long, n_words long, "
    "sightings array<struct<shingle long, position int, context_start int, context string>>"
)


@dataclass(frozen=True)
class OverlapConfig:
    """Match criteria: a hit requires ``min_percent`` of a probe's shingles at matching offsets.

    Probes are sliding windows of ``window`` words over an item; a shorter item is a single probe.
    A threshold of 100 percent requires an exact match, while lower ones allow word substitutions.
    """

    window: int = 10
    shingle_words: int = 3
    min_percent: int = 100

    def __post_init__(self) -> None:
        if not (0 < self.shingle_words <= self.window and 0 < self.min_percent <= 100):
            raise ValueError(f"{self} is out of range")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Match documents against benchmark items (``item_id``, ``text``); both tables may be large.

    A-Z are lowercased, and text is split on non-alphanumeric ASCII characters. For each row,
    returns ``doc_id``, ``n_words``, the sorted ``hits`` (zero-based ``start``, ``length``), the
    number of words they cover as ``n_hit``, and the sorted ``item_ids`` as strings.

    Null text in either table has no words. Each row is evaluated on its own text, regardless of id.
    Items that share an id count as one, and items with a null id produce hits but are not listed.
    An empty benchmark produces no hits. Other columns are ignored.
    """
    with scratch_tables(docs.sparkSession) as checkpoint:
        search = _search_corpus(docs, benchmark, overlap, checkpoint)
        hits_df = checkpoint(
            search.hits.join(search.probes.select("probe", "item_id"), "probe")
            .groupBy(*ROW_KEY)
            .agg(
                F.collect_set(F.struct("start", "length")).alias("hits"),
                F.collect_set("item_id").alias("item_ids"),
            )
        )
        array_cols = (
            F.sort_array(F.coalesce(n, F.array())).alias(n)
            for n in ("hits", "item_ids")
        )
        df = search.rows.join(hits_df, ROW_KEY, "left").select(
            "doc_id", "n_words", *array_cols
        )
        return checkpointed(df.withColumn("n_hit", _count_covered_words(F.col("hits"))))


def drop_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows for which ``find_contamination`` finds no hits, preserving all columns.

    Hits are not joined back to items, so a passage costs the same however many items share it.
    """
    with scratch_tables(docs.sparkSession) as checkpoint:
        hit_keys = checkpointed(
            _search_corpus(docs, benchmark, overlap, checkpoint)
            .hits.select(*ROW_KEY)
            .distinct()
        )
    return nest_with_row_key(docs).join(hit_keys, ROW_KEY, "left_anti").select("doc.*")


class _SearchResult(NamedTuple):
    """Distinct ``probes`` per benchmark item, corpus ``rows``, and the ``hits`` between them."""

    probes: DataFrame
    rows: DataFrame
    hits: DataFrame


def _search_corpus(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig,
    checkpoint: CheckpointFn,
) -> _SearchResult:
    docs = select_keyed_text(docs)
    items = benchmark.select(
        *(F.col(name).cast("string") for name in ("item_id", "text"))
    )
    # Deduplicate probes to avoid join fan-out from duplicate items or repeated text within an item.
    probes = checkpoint(
        map_text_slices(
            items, partial(_build_probes, overlap), _PROBE_SCHEMA
        ).distinct()
    )
    sizes = sorted(size for (size,) in probes.select("size").distinct().collect())
    prefixes = checkpoint(
        _select_probe_prefixes(docs, probes, sizes, overlap, checkpoint)
    )

    find_occurrences = partial(
        _find_shingle_occurrences,
        _broadcast_shingle_filter(prefixes),
        sizes,
        overlap.window,
    )
    scanned_df = checkpoint(map_text_slices(docs, find_occurrences, _OCCURRENCE_SCHEMA))
    occurrences = scanned_df.select(*ROW_KEY, "n_words", F.inline("sightings"))
    return _SearchResult(
        probes, scanned_df, _verify_candidates(occurrences.join(prefixes, "shingle"))
    )


def _select_probe_prefixes(
    docs: DataFrame,
    probes: DataFrame,
    sizes: Sequence[int],
    overlap: OverlapConfig,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Select each distinct probe's rarest shingles by corpus frequency, omitting absent ones."""
    shingles = (
        probes.drop("item_id")
        .distinct()
        .withColumn("needed", F.ceil(F.size("shingles") * overlap.min_percent / 100))
        .withColumn("prefix_size", F.size("shingles") - F.col("needed") + 1)
        .select("*", F.posexplode("shingles").alias("offset", "shingle"))
    )
    shingles = checkpoint(shingles.drop("shingles"))
    count_shingles = partial(
        _count_shingles, _broadcast_shingle_filter(shingles), sizes
    )
    counts = map_text_slices(
        docs.select("text"), count_shingles, "shingle long, count long"
    )
    frequencies = checkpoint(
        counts.groupBy("shingle").agg(F.sum("count").alias("frequency"))
    )
    rank_window = Window.partitionBy("probe").orderBy(
        F.asc_nulls_first("frequency"), "offset"
    )
    return (
        shingles.join(frequencies, "shingle", "left")
        .withColumn("rank", F.row_number().over(rank_window))
        .filter((F.col("rank") <= F.col("prefix_size")) & (F.col("frequency") > 0))
        .select("shingle", "offset", "probe", "length", "size", "needed")
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Keep candidates whose probe is within the document bounds and matches enough shingles."""
    start = F.col("start")
    length = F.col("length")
    size = F.col("size")

    def shingle_matches(offset: Column) -> Column:
        return F.slice("seen", offset, size) == F.slice("sought", offset, size)

    doc_words = F.slice(
        F.split("context", " "), start - F.col("context_start") + 1, length
    )
    matching_offsets = F.filter(
        F.sequence(F.lit(1), length - size + 1), shingle_matches
    )
    return (
        candidates.withColumn("start", F.col("position") - F.col("offset"))
        .filter(
            (length <= F.col("n_words")) & start.between(0, F.col("n_words") - length)
        )
        .withColumn("seen", doc_words)
        .withColumn("sought", F.split("probe", " "))
        .filter(F.size(matching_offsets) >= F.col("needed"))
        .select(*ROW_KEY, "start", "length", "probe")
    )


def _count_covered_words(hits: Column) -> Column:
    def merge_hit(acc: Column, hit: Column) -> Column:
        max_end = F.greatest(acc["reach"], hit["start"] + hit["length"])
        newly_covered = max_end - F.greatest(acc["reach"], hit["start"])
        return F.struct(
            max_end.alias("reach"), (acc["words"] + newly_covered).alias("words")
        )

    initial_state = F.struct(
        F.lit(0).alias("reach"), F.lit(0).cast("long").alias("words")
    )
    return F.aggregate(hits, initial_state, merge_hit)["words"]


def _broadcast_shingle_filter(df: DataFrame) -> Broadcast[BloomFilter]:
    return df.sparkSession.sparkContext.broadcast(BloomFilter(df, "shingle"))


def _build_probes(overlap: OverlapConfig, batch: pa.RecordBatch) -> Columns:
    words = Words(batch["text"], ALPHANUMERIC_RULE)
    counts = np.maximum(words.counts - overlap.window + 1, words.counts > 0)
    item_indices = lengths_to_parent_indices(counts)
    probe_starts = concat_ranges(words.first[:-1], counts)
    lengths = np.minimum(words.counts[item_indices], overlap.window)
    sizes = np.minimum(lengths, overlap.shingle_words)

    n_shingles = lengths - sizes + 1
    starts = concat_ranges(probe_starts, n_shingles)
    shingle_sizes = np.repeat(sizes, n_shingles)
    shingles = np.zeros(len(starts), np.int64)
    for size in np.unique(sizes):
        shingles[shingle_sizes == size] = words.window_hashes(size)[
            starts[shingle_sizes == size]
        ]
    return {
        "item_id": batch["item_id"].take(item_indices),
        "probe": words.phrases(probe_starts, lengths),
        "length": lengths,
        "size": sizes,
        "shingles": to_list_array(shingles, n_shingles),
    }


def _filter_shingles(
    bloom_filter: BloomFilter, sizes: Sequence[int], words: Words
) -> np.ndarray:
    """Return the shingles that pass the Bloom filter, ordered by text.

    The result has three rows: text index, start word index and hash.
    """
    matches = [np.zeros((3, 0), np.int64)]
    for size in sizes:
        hashes = words.window_hashes(size)
        starts = bloom_filter.passing(hashes)
        text_indices = np.searchsorted(words.first, starts, side="right") - 1
        within_text = starts + size <= words.first[text_indices + 1]
        matches.append(np.stack([text_indices, starts, hashes[starts]])[:, within_text])
    shingles = np.hstack(matches)
    return shingles.take(np.argsort(shingles[0], kind="stable"), axis=1)


def _count_shingles(
    bloom_filter: Broadcast[BloomFilter], sizes: Sequence[int], batch: pa.RecordBatch
) -> Columns:
    _, _, hashes = _filter_shingles(
        bloom_filter.value, sizes, Words(batch["text"], ALPHANUMERIC_RULE)
    )
    return dict(zip(("shingle", "count"), np.unique(hashes, return_counts=True)))


def _find_shingle_occurrences(
    bloom_filter: Broadcast[BloomFilter],
    sizes: Sequence[int],
    window: int,
    batch: pa.RecordBatch,
) -> Columns:
    """Return shingle occurrences with their surrounding words, to avoid shuffling full texts."""
    words = Words(batch["text"], ALPHANUMERIC_RULE)
    text_indices, starts, hashes = _filter_shingles(bloom_filter.value, sizes, words)
    context_starts = np.maximum(starts - window + 1, words.first[text_indices])
    fields = {
        "shingle": hashes,
        "position": starts - words.first[text_indices],
        "context_start": context_starts - words.first[text_indices],
        "context": words.phrases(
            context_starts,
            np.minimum(starts + window, words.first[text_indices + 1]) - context_starts,
        ),
    }
    occurrences = to_struct_array(fields)
    return {name: batch[name] for name in (*ROW_KEY, "doc_id")} | {
        "n_words": words.counts,
        "sightings": to_list_array(
            occurrences, np.bincount(text_indices, minlength=len(batch))
        ),
    }
