"""Assign records to shards of near-equal byte size, rebalanced through a small, versioned map.

Each record is hashed to one of a fixed number of *virtual slots*, and the map assigns each slot to
a shard. When the corpus or shard count changes, only a few slots are reassigned and all other
records keep their shard. Records are processed with built-in Spark functions only; just the
per-slot totals are collected to the driver.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from showledger.llm.identity import select_id_and_text
from showledger.toolkit.checkpoints import checkpointed
from showledger.toolkit.filesystem import FileSystem
from showledger.toolkit.skew import target_partition_count

_VERSION_PREFIX = "version-"
_REPEATS_PER_RUN = 4096


@dataclass(frozen=True)
class SlotMap:
    """A mapping from virtual slots to shards.

    Records are hashed by text, which co-locates duplicates. Slots that exceed the target shard size
    are listed in ``spread``: their records are rehashed across all slots by ``doc_id`` and, for
    duplicate rows, by occurrence number.
    """

    version: int
    shards: Sequence[int]
    spread: frozenset[int]


class SlotMaps:
    """Immutable versions of a slot map, stored as Parquet tables in one directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._files = FileSystem(spark, folder)

    def versions(self) -> list[int]:
        """Return the committed versions, identified by their ``_SUCCESS`` marker."""
        return [
            v
            for v in self._begun()
            if self._files.exists(f"{self._location(v)}/_SUCCESS")
        ]

    def table(self, version: int) -> DataFrame:
        """Read a version's ``virtual_slot``, ``shard``, write-time ``bytes`` and ``is_spread``."""
        return self._spark.read.parquet(self._location(version))

    def read(self, version: int) -> SlotMap:
        slots = sorted(self.table(version).collect())
        skewed_slots = frozenset(slot.virtual_slot for slot in slots if slot.is_spread)
        return SlotMap(version, [slot.shard for slot in slots], skewed_slots)

    def latest(self) -> SlotMap | None:
        versions = self.versions()
        return self.read(versions[-1]) if versions else None

    def add(
        self,
        assignments: Sequence[int],
        sizes: Sequence[int],
        skewed_slots: frozenset[int],
    ) -> SlotMap:
        version = max(self._begun(), default=0) + 1
        slot = F.col("id").cast("int")
        self._spark.range(len(assignments), numPartitions=1).select(
            slot.alias("virtual_slot"),
            _array_literal(assignments)[slot].cast("int").alias("shard"),
            _array_literal(sizes)[slot].alias("bytes"),
            slot.isin(sorted(skewed_slots)).alias("is_spread"),
        ).write.parquet(self._location(version))
        return SlotMap(version, assignments, skewed_slots)

    def _begun(self) -> list[int]:
        names = [
            n
            for n in self._files.names_in(self._folder)
            if n.startswith(_VERSION_PREFIX)
        ]
        return sorted(int(name.removeprefix(_VERSION_PREFIX)) for name in names)

    def _location(self, version: int) -> str:
        return f"{self._folder}/{_VERSION_PREFIX}{version}"


def assign_shards(
    docs: DataFrame, slot_maps: SlotMaps, n_shards: int, slots: int = 4096
) -> DataFrame:
    """Rebalance the latest slot map for these documents, save it as a new version, and apply it.

    Returns one row per input row with ``doc_id``, ``size`` (UTF-8 bytes of the text, plus 1),
    ``text_crc32``, ``virtual_slot``, ``shard``, ``position`` and ``map_version``. Positions are
    zero-based and contiguous within each shard, in a deterministic pseudo-random order. Use on the
    order of a hundred slots per shard.

    Null text is treated as empty, and a null ID like any other ID. Duplicate rows each get their
    own position and are redistributed like other duplicate texts. A map is saved even for empty
    input. Other columns are ignored.
    """
    previous_map = slot_maps.latest()
    if not 0 < n_shards <= slots:
        raise ValueError(f"Cannot fill {n_shards} shards from {slots} slots")
    if previous_map and len(previous_map.shards) != slots:
        raise ValueError(
            f"The stored map has {len(previous_map.shards)} slots, which cannot change"
        )

    records = checkpointed(_build_slot_records(docs, slots))
    sizes = _slot_sizes(records, slots)
    target_size = sum(sizes) / n_shards
    skewed_slots = frozenset(
        slot for slot, size in enumerate(sizes) if size > target_size
    )
    skewed_slots |= previous_map.spread if previous_map else frozenset()
    if skewed_slots:
        slot = F.col("virtual_slot")
        rehashed_slot = F.when(
            slot.isin(sorted(skewed_slots)), _hash_bucket(slots, "doc_id", "repeat")
        )
        records = records.withColumn("virtual_slot", rehashed_slot.otherwise(slot))
        sizes = _slot_sizes(records, slots)

    assignments = (
        previous_map.shards
        if previous_map
        else [slot % n_shards for slot in range(slots)]
    )
    new_map = slot_maps.add(
        rebalance_slots(assignments, sizes, n_shards), sizes, skewed_slots
    )
    sharded_df = records.withColumn(
        "shard", _array_literal(new_map.shards)[F.col("virtual_slot")].cast("int")
    )
    numbered_df = _with_shard_position(sharded_df, slots // n_shards).drop("repeat")
    return numbered_df.withColumn("map_version", F.lit(new_map.version))


def rebalance_slots(
    assignments: Sequence[int], sizes: Sequence[int], n_shards: int
) -> list[int]:
    """Keep slots that fit their shard's target size; move the rest to the least-loaded shards."""
    target_size = sum(sizes) / n_shards
    new_assignments = list(assignments)
    loads = [0] * n_shards
    unassigned_slots = []
    for slot in sorted(range(len(sizes)), key=lambda slot: -sizes[slot]):
        shard = assignments[slot]
        if shard >= n_shards or loads[shard] + sizes[slot] > target_size:
            if sizes[slot] <= target_size / 100:
                unassigned_slots.append(slot)
                continue
            # Reassign large slots immediately, while a shard still has capacity for them.
            shard = new_assignments[slot] = loads.index(min(loads))
        loads[shard] += sizes[slot]

    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for slot in unassigned_slots:
        load, new_assignments[slot] = load_heap[0]
        heapq.heapreplace(load_heap, (load + sizes[slot], new_assignments[slot]))
    return new_assignments


def _build_slot_records(docs: DataFrame, slots: int) -> DataFrame:
    """Return sharding metadata for each row, without the text.

    ``repeat`` is null for the first occurrence of a row, then 1, 2, etc. Duplicates are counted and
    re-expanded in bounded chunks, so a large group is never materialized in a single task.
    """
    content = F.coalesce("text", F.lit("")).cast("binary")
    count = F.col("count")
    repeat_indices = F.sequence(
        "first", F.least(F.col("first") + _REPEATS_PER_RUN, count) - 1
    )
    return (
        select_id_and_text(docs)
        .groupBy(
            "doc_id",
            (F.length(content).cast("long") + 1).alias("size"),
            F.crc32(content).alias("text_crc32"),
            _hash_bucket(slots, content).alias("virtual_slot"),
        )
        .count()
        .withColumn(
            "first", F.explode(F.sequence(F.lit(0), count - 1, F.lit(_REPEATS_PER_RUN)))
        )
        .repartition(target_partition_count(docs), "doc_id", "text_crc32", "first")
        .withColumn("repeat", F.explode(repeat_indices))
        .withColumn("repeat", F.nullifzero("repeat"))
        .drop("count", "first")
    )


def _slot_sizes(records: DataFrame, slots: int) -> list[int]:
    totals = dict(records.groupBy("virtual_slot").agg(F.sum("size")).collect())
    return [totals.get(slot, 0) for slot in range(slots)]


def _with_shard_position(sharded_df: DataFrame, n_buckets: int) -> DataFrame:
    """Add each row's ``position`` within its shard.

    Rows are ranked per hash bucket (``lane``), so no task sorts an entire shard or duplicate group.
    """
    bucketed_df = sharded_df.withColumn(
        "lane", _hash_bucket(n_buckets, "doc_id", "text_crc32", "repeat")
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("lane")
    ) - F.col("count")
    # Safe to broadcast: the total number of buckets never exceeds the number of virtual slots.
    offsets_df = (
        bucketed_df.groupBy("shard", "lane").count().withColumn("before", bucket_offset)
    )
    bucket_window = Window.partitionBy("shard", "lane").orderBy(
        "doc_id", "text_crc32", "size", "repeat"
    )
    return (
        bucketed_df.withColumn("rank", F.row_number().over(bucket_window))
        .join(F.broadcast(offsets_df), ["shard", "lane"])
        .select(
            *sharded_df.columns, (F.col("before") + F.col("rank") - 1).alias("position")
        )
    )


def _hash_bucket(n_buckets: int, *columns: Column | str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(n_buckets)).cast("int")


def _array_literal(values: Sequence[int]) -> Column:
    """Build a single array literal; ``lit`` would create one expression per element."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<bigint>")
