"""Inverted index over sketch values, used to generate candidate pairs for verification.

A *node* is a distinct shingle set. Posting lists are never expanded into all pairs. Each member is
first paired with the list's *hub*, the member with the highest typicality. Only the *outsiders*,
which remain outside the list's largest group after that step, need a further neighbor search.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showledger.llm.arrays import is_run_start, concat_ranges
from showledger.llm.batches import Columns, map_batches, rebatch_by_key
from showledger.llm.bottom_k import SimilarityConfig, fold_parity_bitmap, parity_width
from showledger.toolkit.checkpoints import CheckpointFn
from showledger.toolkit.sequences import top_n_per_group

_PAIR_COLUMNS = ("node", "other", "distance", "other_group")


def build_prefix_index(
    nodes: DataFrame, similarity: SimilarityConfig, checkpoint: CheckpointFn
) -> DataFrame:
    """Build a prefix-filter index with each ``node``'s rarest sketch values in ``lists``.

    The prefix is long enough that any two linked nodes share a value. Values unique to one sketch
    count towards the prefix length but need no posting list, so a mostly unique text is not
    indexed at all, regardless of any boilerplate it contains.
    """
    sketch_values = nodes.select(
        "node", "n_shingles", F.explode("sketch").alias("value")
    )
    # Checkpoint so the join reads two plain shuffles and Spark can split skewed values.
    shared_values = checkpoint(
        sketch_values.groupBy("value").count().filter(F.col("count") > 1)
    )
    prefix_length = (
        F.size("by_rarity") - similarity.least_overlap(F.col("n_shingles")) + 1
    )
    return (
        sketch_values.join(shared_values, "value")
        .groupBy("node", "n_shingles")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "value"))).alias("by_rarity"),
            F.sum(F.floor(100 * F.log2("count"))).alias("typicality"),
        )
        .filter(prefix_length > 0)
        .select(
            "node",
            "typicality",
            F.slice("by_rarity", 1, prefix_length.cast("int")).alias("lists"),
        )
    )


def prune_long_posting_lists(
    prefix_index: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
    long_list_threshold: int,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Remove nodes from long posting lists if too many of their shingles are unique.

    Uniqueness is measured among the nodes that appear in any long list. Long lists come from
    boilerplate, and most of their members have nothing else in common.
    """
    short_lists = F.filter("lists", lambda entry: entry["count"] <= long_list_threshold)
    if (
        long_list_nodes := prefix_index.filter(F.size(short_lists) < F.size("lists"))
    ).isEmpty():
        return prefix_index
    unique_allowance = F.size("shingles").cast("long") * (100 - similarity.min_percent)
    prune_flags = (
        shingle_sets.join(long_list_nodes, "node", "left_semi")
        .select(
            "node",
            unique_allowance.alias("allowance"),
            F.explode("shingles").alias("shingle"),
        )
        .groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            *(F.min(c).alias(c) for c in ("node", "allowance")),
        )
        .filter(F.col("holders") == 1)
        .groupBy("node")
        .agg((100 * F.count("*") > F.min("allowance")).alias("is_loner"))
    )
    pruned_lists = (
        F.when(F.col("is_loner"), short_lists).otherwise(F.col("lists")).alias("lists")
    )
    return checkpoint(
        prefix_index.join(prune_flags, "node", "left").select(
            "node", "typicality", pruned_lists
        )
    )


def find_hub_pairs(prefix_index: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
    """Pair each ``node`` with the hub (``other``) of each of its lists, with the hub's ``rank``."""
    postings = _explode_postings(prefix_index, "typicality")
    hubs = checkpoint(
        postings.groupBy("value").agg(
            F.max(F.struct("typicality", "node")).alias("rank")
        )
    )
    pairs = postings.join(hubs, "value").select(
        "node", F.col("rank.node").alias("other"), "rank"
    )
    return pairs.filter(F.col("node") != F.col("other")).distinct()


def get_unresolved_postings(
    prefix_index: DataFrame, checkpoint: CheckpointFn
) -> DataFrame:
    """Return the postings of lists that span several groups and have an ``is_unsettled`` node."""
    postings = _explode_postings(prefix_index, "group", "is_unsettled")
    unresolved_lists = (
        postings.groupBy("value", "group")
        .agg(F.count("*").alias("count"), F.max("is_unsettled").alias("is_open"))
        .groupBy("value")
        .agg(
            F.sum("count").alias("members"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
            F.max_by("group", "count").alias("main_group"),
            F.max("is_open").alias("is_open"),
        )
        .filter(F.col("is_open") & (F.col("outsiders") > 0))
    )
    return postings.select("value", "node").join(checkpoint(unresolved_lists), "value")


def find_cross_group_neighbors(
    postings: DataFrame, similarity: SimilarityConfig, tile_size: int, places: int
) -> DataFrame:
    """Find the nearest neighbors in other groups for each outsider in ``get_unresolved_postings``.

    Each posting list is searched in tiles of about ``tile_size`` outsiders and members, using only
    set sizes and parity bitmaps. A pair is emitted only from the first list both nodes share.
    ``place`` ranks a node's neighbors within their group. Candidates are dropped only when a node
    already has ``places`` neighboring groups, or ``places`` neighbors in one group.
    """

    def assign_tiles(
        is_query: bool, own_count_col: str, other_count_col: str
    ) -> Column:
        """Hash a node to one bucket on its side and pair it with every bucket on the other side."""
        own_bucket = F.pmod(
            F.xxhash64("node"), F.ceil(F.col(own_count_col) / tile_size)
        )

        def build_tile(other_bucket: Column) -> Column:
            tile_key = F.xxhash64(
                "value",
                *(
                    (own_bucket, other_bucket)
                    if is_query
                    else (other_bucket, own_bucket)
                ),
            )
            return F.struct(tile_key.alias("tile"), F.lit(is_query).alias("seeks"))

        return F.transform(
            F.sequence(F.lit(0), F.ceil(F.col(other_count_col) / tile_size) - 1),
            build_tile,
        )

    member_tiles = assign_tiles(False, "members", "outsiders")
    member_and_query_tiles = F.concat(
        member_tiles, assign_tiles(True, "outsiders", "members")
    )
    tiles = postings.select(
        *("node", "group", "n_shingles", "parity"),
        F.filter("lists.value", lambda value: value < F.col("value")).alias(
            "earlier_lists"
        ),
        F.inline(
            F.when(F.col("group") == F.col("main_group"), member_tiles).otherwise(
                member_and_query_tiles
            )
        ),
    )
    pairs = map_batches(
        tiles.repartition("tile").sortWithinPartitions("tile"),
        partial(_search_tiles, similarity.min_percent, places),
        ", ".join(f"{name} long" for name in _PAIR_COLUMNS),
    )
    order_by = [F.col("distance"), F.col("other")]
    return top_n_per_group(pairs.distinct(), ["node", "other_group"], order_by, places)


def _explode_postings(prefix_index: DataFrame, *columns: str) -> DataFrame:
    return prefix_index.select(
        "node", *columns, F.explode("lists.value").alias("value")
    )


def _search_tiles(
    min_percent: int, places: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in rebatch_by_key(batches, "tile"):
        columns = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.schema.names
        }
        pair_chunks = [np.zeros((len(_PAIR_COLUMNS), 0), np.int64)]
        for start, end in pairwise(
            [*np.flatnonzero(is_run_start(columns["tile"])), len(batch)]
        ):
            tile = {name: values[start:end] for name, values in columns.items()}
            pair_chunks += _search_tile(tile, min_percent, places)
        yield dict(zip(_PAIR_COLUMNS, np.hstack(pair_chunks)))


def _search_tile(tile: Columns, min_percent: int, places: int) -> Iterator[np.ndarray]:
    member_indices = np.flatnonzero(~tile["seeks"])
    nodes, groups, sizes = (
        tile[name][member_indices] for name in ("node", "group", "n_shingles")
    )

    @cache
    def get_member_bitmaps(width: int) -> np.ndarray:
        """Fold bitmaps to ``width``, padding narrower ones, whose sets are too small to compare."""
        return np.array(
            [
                fold_parity_bitmap(bitmap.ljust(width), width)
                for bitmap in tile["parity"][member_indices]
            ]
        )

    @cache
    def get_member_earlier_lists() -> list[list[int]]:
        return [values.tolist() for values in tile["earlier_lists"][member_indices]]

    for query_idx in np.flatnonzero(tile["seeks"]):
        query_size = int(tile["n_shingles"][query_idx])
        in_size_range = (100 * sizes >= min_percent * query_size) & (
            100 * query_size >= min_percent * sizes
        )
        if not len(
            candidates := np.flatnonzero(
                in_size_range & (groups != tile["group"][query_idx])
            )
        ):
            continue
        width = parity_width(query_size * min_percent // 100)
        differing_bits = get_member_bitmaps(width)[candidates] ^ fold_parity_bitmap(
            tile["parity"][query_idx], width
        )
        distances = np.bitwise_count(differing_bits).sum(axis=1, dtype=np.int64)
        keep_mask = distances * (100 + min_percent) <= (
            sizes[candidates] + query_size
        ) * (100 - min_percent)
        if keep_mask.any():
            earlier_lists = set(tile["earlier_lists"][query_idx].tolist())
            keep_mask[keep_mask] = [
                earlier_lists.isdisjoint(get_member_earlier_lists()[i])
                for i in candidates[keep_mask]
            ]
            candidates = candidates[keep_mask]
            query_nodes = np.full(len(candidates), tile["node"][query_idx])
            yield _select_nearest_pairs(
                np.stack(
                    [
                        query_nodes,
                        nodes[candidates],
                        distances[keep_mask],
                        groups[candidates],
                    ]
                ),
                places,
            )


def _select_nearest_pairs(pairs: np.ndarray, places: int) -> np.ndarray:
    """Limit one node's pairs to the ``places`` nearest members of its ``places`` nearest groups."""
    if pairs.shape[1] <= places:
        return pairs
    *_, distances, groups = pairs = pairs[:, np.lexsort(pairs)]
    group_starts = np.flatnonzero(is_run_start(groups))
    group_sizes = np.diff(group_starts, append=len(groups))
    nearest_groups = np.argsort(distances[group_starts])[:places]
    return pairs[
        :,
        concat_ranges(
            group_starts[nearest_groups],
            np.minimum(group_sizes[nearest_groups], places),
        ),
    ]
