"""Group near-duplicate documents using MinHash with bottom-k sketches from one hash function.

Documents with identical shingle sets are collapsed into one node. An inverted index of sketch
values generates candidate pairs (``overlap_lists``), which are filtered by the union sketch's
estimate and verified by the exact Jaccard similarity of the full sets. Pairs that are already
connected are skipped.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showledger.llm import overlap_lists
from showledger.llm.arrays import to_list_array
from showledger.llm.batches import Columns, map_text_slices
from showledger.llm.bottom_k import SimilarityConfig, build_parity_bitmap
from showledger.llm.identity import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    select_keyed_text,
    join_on_row_key,
    nest_with_row_key,
)
from showledger.toolkit.checkpoints import (
    CheckpointFn,
    checkpointed,
    coalesce_for_write,
    scratch_tables,
)
from showledger.toolkit.frames import union_by_name
from showledger.toolkit.graphs import connected_components
from showledger.toolkit.sequences import top_n_per_group

_SKETCH_SCHEMA = f"{ROW_KEY_SCHEMA}, doc_id long, n_shingles long, fingerprint binary, sketch array<long>"
_SHINGLE_SET_SCHEMA = "node long, n_shingles long, sketch array<long>, parity binary, shingles array<long>"
_CANDIDATE_GROWTH_FACTOR = 32


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_size: int = 1024,
) -> DataFrame:
    """Group documents that are directly or transitively similar into connected components.

    A-Z are lowercased and words are split on ASCII whitespace. For each row, returns ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id in its group) and ``kept`` (whether the row
    has that id). ``tile_size`` controls task size and never affects the result.

    Null or blank texts match nothing. Ids may be non-unique or null; a group with only null ids has
    a null ``component_id``. Duplicate rows get the same result. Other columns are ignored.
    """
    assignments = _assign_duplicate_groups(docs, similarity, tile_size)
    component_id = F.col("leader.doc_id").alias("component_id")
    is_kept = F.col("doc_id").eqNullSafe(F.col("leader.doc_id")).alias("kept")
    return assignments.select("doc_id", "n_shingles", component_id, is_kept)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_size: int = 1024,
) -> DataFrame:
    """Keep a single row with the smallest id from each group, preserving all its columns."""
    assignments = _assign_duplicate_groups(docs, similarity, tile_size)
    is_leader = F.struct(*ROW_KEY) == F.struct(*(f"leader.{name}" for name in ROW_KEY))
    leader_keys = assignments.filter(is_leader).select(*ROW_KEY).distinct()
    # Each task deduplicates its rows before the shuffle. Use an inner join, because Spark would
    # push a semi join below the deduplication.
    deduplicated = top_n_per_group(
        nest_with_row_key(docs), ROW_KEY, [F.col(name) for name in ROW_KEY], places=1
    )
    return join_on_row_key(deduplicated, leader_keys, "inner").select("doc.*")


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig, tile_size: int
) -> DataFrame:
    """Return each row's key, id and ``n_shingles``, with its group's first row as ``leader``."""
    docs = select_keyed_text(docs)
    sort_key = F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", *ROW_KEY)
    with scratch_tables(docs.sparkSession, compact=True) as checkpoint:
        sketches = checkpoint(
            map_text_slices(
                docs, partial(_compute_sketches, similarity), _SKETCH_SCHEMA
            )
        )
        nodes = checkpoint(
            sketches.filter(F.col("n_shingles") > 0)
            .groupBy("fingerprint", "n_shingles")
            .agg(F.min(sort_key).alias("leader"), F.first("sketch").alias("sketch"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        prefix_index = checkpoint(
            overlap_lists.build_prefix_index(nodes, similarity, checkpoint)
        )
        indexed_nodes = nodes.select("node", "leader.*").join(
            prefix_index, "node", "left_semi"
        )
        texts = join_on_row_key(docs, indexed_nodes, "inner").select("node", "text")
        # Duplicate rows share a key. Keep one shingle set per node to avoid fan-out in pair joins.
        texts = coalesce_for_write(texts.dropDuplicates(["node"]))
        shingle_sets = checkpoint(
            map_text_slices(
                texts, partial(_compute_shingle_sets, similarity), _SHINGLE_SET_SCHEMA
            )
        )
        prefix_index = overlap_lists.prune_long_posting_lists(
            prefix_index, shingle_sets, similarity, tile_size, checkpoint
        )
        groups = _Linker(
            prefix_index, shingle_sets, similarity, tile_size, checkpoint
        ).groups()

        members = checkpoint(
            nodes.join(groups, "node", "left").select(
                "fingerprint", "leader", F.coalesce("group", "node").alias("group")
            )
        )
        leaders = checkpoint(
            members.groupBy("group").agg(F.min("leader").alias("leader"))
        )
        assignments = sketches.join(
            members.drop("leader").join(leaders, "group"), "fingerprint", "left"
        )
        leader = F.coalesce("leader", sort_key).alias("leader")
        return checkpointed(
            coalesce_for_write(
                assignments.select(*ROW_KEY, "doc_id", "n_shingles", leader)
            )
        )


@dataclass(frozen=True)
class _Linker:
    listings: DataFrame
    sets: DataFrame
    similarity: SimilarityConfig
    tile_size: int
    store: CheckpointFn

    def groups(self) -> DataFrame:
        """Return the ``group`` of every indexed ``node``.

        Each iteration verifies every unresolved node's nearest neighbors in other groups. If
        unchecked candidates remain in groups it has not merged with, the next iteration multiplies
        the candidate limit, so no edge is missed.
        """
        hub_edges = self._confirmed(
            overlap_lists.find_hub_pairs(self.listings, self.store)
        )
        best_hub = F.coalesce(F.max("rank")["node"], F.col("node")).alias("group")
        groups = (
            union_by_name([hub_edges, self.listings.select("node")])
            .groupBy("node")
            .agg(best_hub)
        )
        groups = self.store(groups).withColumn("is_unsettled", F.lit(True))
        max_candidates = max(1, self.tile_size // 4)
        while True:
            pairs = self.store(self._strangers(groups, max_candidates))
            groups = self.store(
                _merge_groups(groups.drop("is_unsettled"), self._confirmed(pairs))
            )
            unresolved = self.store(
                _find_unresolved_nodes(pairs, groups, max_candidates)
            )
            if unresolved.isEmpty():
                return groups
            unresolved_flags = unresolved.distinct().withColumn(
                "is_unsettled", F.lit(True)
            )
            groups = groups.join(unresolved_flags, "node", "left")
            max_candidates = max_candidates * _CANDIDATE_GROWTH_FACTOR

    def _strangers(self, groups: DataFrame, max_candidates: int) -> DataFrame:
        summaries = self.sets.select("node", "n_shingles", "parity")
        nodes = self.store(self.listings.join(groups, "node").join(summaries, "node"))
        postings = overlap_lists.get_unresolved_postings(nodes, self.store).join(
            nodes, "node"
        )
        return overlap_lists.find_cross_group_neighbors(
            postings, self.similarity, self.tile_size, max_candidates
        )

    def _confirmed(self, pairs: DataFrame) -> DataFrame:
        """Keep the (``node``, ``other``) pairs that pass the estimated and exact Jaccard checks."""
        predicates = {
            "sketch": self.similarity.estimate_passes,
            "shingles": self.similarity.is_linked,
        }
        for column, predicate in predicates.items():
            lookup = self.sets.select("node", column)
            pairs = (
                pairs.join(lookup.toDF("node", "ours"), "node")
                .join(lookup.toDF("other", "theirs"), "other")
                .filter(predicate(F.col("ours"), F.col("theirs")))
                .drop("ours", "theirs")
            )
        return pairs


def _merge_groups(groups: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the groups connected by ``edges``."""
    components = connected_components(_with_groups(edges, groups)).toDF(
        "group", "merged"
    )
    merged_group = F.coalesce("merged", "group").alias("group")
    return groups.join(components, "group", "left").select("node", merged_group)


def _find_unresolved_nodes(
    pairs: DataFrame, groups: DataFrame, max_candidates: int
) -> DataFrame:
    """Return nodes that hit the limit on candidate groups or on candidates in an unmerged group."""
    at_group_limit = (
        pairs.filter("place = 1")
        .groupBy("node")
        .count()
        .filter(F.col("count") >= max_candidates)
    )
    unmerged_at_limit = _with_groups(
        pairs.filter(F.col("place") == max_candidates), groups
    ).filter("a <> b")
    return at_group_limit.select("node").union(unmerged_at_limit.select("node"))


def _with_groups(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    return pairs.join(groups.toDF("node", "a"), "node").join(
        groups.toDF("other", "b"), "other"
    )


def _compute_sketches(similarity: SimilarityConfig, batch: pa.RecordBatch) -> Columns:
    shingle_sets = list(similarity.shingle_sets(batch["text"]))
    return {
        **{name: batch[name] for name in (*ROW_KEY, "doc_id")},
        **_sizes_and_sketches(similarity, shingle_sets),
        "fingerprint": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
    }


def _compute_shingle_sets(
    similarity: SimilarityConfig, batch: pa.RecordBatch
) -> Columns:
    shingle_sets = list(similarity.shingle_sets(batch["text"]))
    return {
        "node": batch["node"],
        **_sizes_and_sketches(similarity, shingle_sets),
        "parity": [build_parity_bitmap(shingles) for shingles in shingle_sets],
        "shingles": _sets_to_list_array(shingle_sets),
    }


def _sizes_and_sketches(
    similarity: SimilarityConfig, shingle_sets: list[np.ndarray]
) -> Columns:
    sketches = [shingles[: similarity.sketch_size] for shingles in shingle_sets]
    return {
        "n_shingles": [len(shingles) for shingles in shingle_sets],
        "sketch": _sets_to_list_array(sketches),
    }


def _sets_to_list_array(shingle_sets: list[np.ndarray]) -> pa.ListArray:
    return to_list_array(
        np.concatenate(shingle_sets),
        np.array([len(shingles) for shingles in shingle_sets]),
    )
