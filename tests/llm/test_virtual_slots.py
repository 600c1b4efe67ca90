from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest

from showledger.llm.queries import balanced_shards
from showledger.llm.virtual_slots import SlotMaps, assign_shards
from tests.llm.corpora import create_documents_df, edge_case_rows, generate_text
from tests.support import sorted_rows

ROWS = [(n, generate_text(n, 1 + n % 60)) for n in range(6000)]


def assert_balanced_and_gapless(
    rows: list, n_shards: int, tolerance: float = 0.01
) -> None:
    shard_sizes = Counter()
    positions_by_shard = defaultdict(list)
    for row in rows:
        shard_sizes[row.shard] += row.size
        positions_by_shard[row.shard].append(row.position)
    assert sorted(shard_sizes) == list(range(n_shards))
    assert max(shard_sizes.values()) <= (1 + tolerance) * min(shard_sizes.values())
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_rebalancing_limits_data_movement_and_preserves_earlier_versions(
    spark, tmp_path
):
    docs = create_documents_df(spark, ROWS)
    slot_maps = SlotMaps(spark, str(tmp_path))
    assignments = []
    for n_shards in (8, 9, 7):
        rows = assign_shards(docs, slot_maps, n_shards).orderBy("doc_id").collect()
        assert_balanced_and_gapless(rows, n_shards)
        assignments.append(rows)
    initial_rows, rebalanced_rows, _ = assignments
    moved_bytes = sum(
        a.size for a, b in zip(initial_rows, rebalanced_rows) if a.shard != b.shard
    )
    assert moved_bytes <= 1.05 * sum(row.size for row in initial_rows) / 9
    assert [row.virtual_slot for row in initial_rows] == [
        row.virtual_slot for row in rebalanced_rows
    ]
    assert slot_maps.versions() == [1, 2, 3]
    initial_map = slot_maps.read(1)
    assert all(
        initial_map.shards[row.virtual_slot] == row.shard for row in initial_rows
    )
    with pytest.raises(ValueError, match="cannot change"):
        assign_shards(docs, slot_maps, 8, slots=100)


def test_duplicates_are_colocated_unless_they_exceed_shard_size(spark, tmp_path):
    duplicate_text = generate_text(-1, 30)
    hot_text = generate_text(-2, 31)
    rows = ROWS + [
        (10_000 + n, duplicate_text if n < 300 else hot_text) for n in range(3300)
    ]
    assignments = assign_shards(
        create_documents_df(spark, rows), SlotMaps(spark, str(tmp_path)), 8
    ).collect()
    assert_balanced_and_gapless(assignments, 8)
    assert (
        len(
            {
                row.shard
                for row in assignments
                if row.text_crc32 == zlib.crc32(duplicate_text.encode())
            }
        )
        == 1
    )


def test_duplicate_row_assignment_is_independent_of_input_partitioning(spark, tmp_path):
    rows = (
        ROWS
        + [(None, generate_text(-1, 30))] * 8192
        + [(1, generate_text(-2, 30))] * 4097
    )
    assignments, repartitioned_assignments = (
        assign_shards(
            create_documents_df(spark, rows).repartition(n),
            SlotMaps(spark, f"{tmp_path}/{n}"),
            8,
        )
        for n in (2, 5)
    )
    assigned_rows = assignments.collect()
    assert_balanced_and_gapless(assigned_rows, 8)
    assert Counter(row.doc_id for row in assigned_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert sorted_rows(assigned_rows) == sorted_rows(repartitioned_assignments)


def test_handles_edge_case_rows_and_empty_input(spark, tmp_path):
    slot_maps = SlotMaps(spark, str(tmp_path))
    assert assign_shards(create_documents_df(spark, []), slot_maps, 1).isEmpty()
    assignments = assign_shards(
        create_documents_df(spark, edge_case_rows()), slot_maps, 1
    )
    assert_balanced_and_gapless(assignments.collect(), 1)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in edge_case_rows()]
    assert sorted_rows(
        assignments.select("doc_id", "size", "text_crc32")
    ) == sorted_rows(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded
    )


def test_sample_documents_are_balanced_across_eight_shards(spark, medium_dataset):
    assignments = balanced_shards(spark, medium_dataset).withColumnRenamed(
        "slot", "position"
    )
    assert_balanced_and_gapless(assignments.collect(), 8)
