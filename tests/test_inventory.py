"""Tests for row counts of warehouse tables."""

from __future__ import annotations

from showledger.plans.inventory import read_row_counts
from tests.support import make_df, reopen_warehouse, sorted_rows, settings
from tests.workload import recorded_tasks


def test_row_count_scans_one_row_per_file(spark, warehouse, tmp_path):
    warehouse.create("silver.numbers", spark.range(50_000, numPartitions=3))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        with recorded_tasks(spark, tmp_path) as tasks:
            counts = read_row_counts(warehouse, ["silver.numbers"])
    assert sum(task.rows_scanned for task in tasks) == 3
    assert sorted_rows(counts) == [("silver.numbers", 50_000)]


def test_row_counts_match_table_reads_for_nulls_duplicates_and_empty_tables(
    spark, warehouse
):
    df = make_df(spark, "id long", [(1,), (1,), (None,)])
    warehouse.create("silver.appended", df)
    warehouse.append("silver.appended", df)
    warehouse.create("silver.emptied", df)
    warehouse.replace("silver.emptied", df.limit(0))
    warehouse.ensure("silver.no_files", df.schema)
    warehouse.ensure("audit.no_runs", df.schema, partition_column="run")
    runs = {run: warehouse.stage("audit.runs", df) for run in "abc"}
    warehouse.publish_partitions("audit.runs", "run", runs)
    updated_runs = {"b": warehouse.stage_empty("audit.runs", df.schema), "d": runs["a"]}
    warehouse.publish_partitions("audit.runs", "run", updated_runs)

    expected = {"silver.appended": 6, "silver.emptied": 0, "silver.no_files": 0}
    expected |= {"audit.no_runs": 0, "audit.runs": 9}
    assert {table: warehouse.read(table).count() for table in expected} == expected
    assert (
        dict(sorted_rows(read_row_counts(reopen_warehouse(warehouse), expected)))
        == expected
    )


def test_row_counts_remain_readable_after_source_files_are_deleted(spark, warehouse):
    warehouse.create("silver.numbers", spark.range(5))
    counts = read_row_counts(warehouse, ["silver.numbers"])
    warehouse.replace("silver.numbers", spark.range(2))
    warehouse.discard_replaced()
    assert sorted_rows(counts) == [("silver.numbers", 5)]
