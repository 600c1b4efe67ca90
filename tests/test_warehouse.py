from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from showledger.model import BIGINT, TEXT, build_schema
from showledger.sources.catalog import TableExistsError
from showledger.sources.warehouse import Warehouse
from tests.support import make_df, reopen_warehouse, sorted_rows

TABLE = "shop.items"
SCHEMA = build_schema(id=BIGINT, name=TEXT)


@pytest.fixture
def stocked(spark, warehouse):
    warehouse.create(TABLE, make_df(spark, SCHEMA, [(1, "a")]))
    return warehouse


def test_table_can_be_queried_with_sql(spark, stocked):
    assert sorted_rows(
        spark.sql(f"SELECT name FROM {stocked.catalog_name(TABLE)}")
    ) == [("a",)]


def test_create_raises_if_table_exists(spark, stocked):
    with pytest.raises(TableExistsError):
        stocked.create(TABLE, make_df(spark, SCHEMA, []))
    assert sorted_rows(stocked.read(TABLE)) == [(1, "a")]


def test_ensure_creates_table_only_if_missing(stocked):
    stocked.ensure(TABLE, SCHEMA)
    stocked.ensure("other.items", SCHEMA)
    assert sorted_rows(stocked.read(TABLE)) == [(1, "a")]
    assert stocked.read("other.items").schema == SCHEMA
    assert stocked.read("other.items").isEmpty()


def test_replacing_table_from_itself_does_not_affect_existing_readers(stocked):
    before_df = stocked.read(TABLE)
    after_df = stocked.replace(
        TABLE, before_df.select((F.col("id") + 1).alias("next_id"))
    )
    assert (sorted_rows(before_df), sorted_rows(after_df), after_df.columns) == (
        [(1, "a")],
        [(2,)],
        ["next_id"],
    )


def test_replaced_snapshots_are_listed_for_cleanup(spark, stocked):
    old_files = stocked.read(TABLE).inputFiles()
    assert stocked.unused_folders() == []
    stocked.replace(TABLE, make_df(spark, SCHEMA, []))
    assert sorted(spark.read.parquet(*stocked.unused_folders()).inputFiles()) == sorted(
        old_files
    )


def test_reload_matches_columns_by_name_and_preserves_schema(spark, stocked):
    reordered_df = make_df(spark, "name string, id int", [("b", 2)])
    assert sorted_rows(stocked.reload(TABLE, reordered_df)) == [(2, "b")]
    assert sorted_rows(
        stocked.reload(TABLE, make_df(spark, "id string", [("3",)]))
    ) == [(3, None)]
    assert stocked.read(TABLE).schema == SCHEMA


def test_failed_reload_preserves_existing_rows(spark, stocked):
    with pytest.raises(ValueError, match="colour"):
        stocked.reload(TABLE, make_df(spark, "colour string", []))
    invalid_last_row_df = spark.range(100).selectExpr("if(id < 99, '1', 'x') AS id")
    with pytest.raises(PySparkException):
        stocked.reload(TABLE, invalid_last_row_df)
    assert (
        sorted_rows(stocked.read(TABLE))
        == sorted_rows(reopen_warehouse(stocked).read(TABLE))
        == [(1, "a")]
    )


def test_add_column_is_idempotent_and_existing_rows_read_null(spark, stocked):
    stocked.add_column_if_missing(TABLE, "owner", TEXT)
    stocked.add_column_if_missing(TABLE, "owner", TEXT)
    stocked.append(TABLE, make_df(spark, "id long, owner string", [(2, "o")]))
    for handle in (stocked, reopen_warehouse(stocked)):
        assert sorted_rows(handle.read(TABLE)) == [(1, "a", None), (2, None, "o")]


def test_partitions_are_overwritten_independently(spark, warehouse):
    for partition, value in [("a", 1), ("it's", 2), ("a", 3)]:
        snapshot = warehouse.stage(TABLE, make_df(spark, "id long", [(value,)]))
        warehouse.publish_partitions(TABLE, "part", {partition: snapshot})
    for handle in (warehouse, reopen_warehouse(warehouse)):
        assert sorted_rows(handle.read(TABLE)) == [(2, "it's"), (3, "a")]


def test_changes_are_visible_across_warehouse_handles(spark, warehouse):
    other_handle = Warehouse(spark, warehouse.root, warehouse.prefix)
    for handle, partition, value in [
        (warehouse, "a", 1),
        (other_handle, "b", 2),
        (warehouse, "b", 3),
    ]:
        snapshot = handle.stage(TABLE, make_df(spark, "id long", [(value,)]))
        handle.publish_partitions(TABLE, "part", {partition: snapshot})
    assert sorted_rows(other_handle.read(TABLE)) == [(1, "a"), (3, "b")]


def test_replace_rejects_catalog_table_owned_by_another_warehouse(
    spark, stocked, tmp_path
):
    other_warehouse = Warehouse(spark, str(tmp_path), stocked.prefix)
    with pytest.raises(TableExistsError):
        other_warehouse.replace(TABLE, make_df(spark, SCHEMA, []))
    assert sorted_rows(stocked.read(TABLE)) == [(1, "a")]


def test_root_path_supports_spaces_and_quotes(spark, warehouse, tmp_path):
    special_path_warehouse = Warehouse(
        spark, str(tmp_path / "it's 100% here"), warehouse.prefix
    )
    special_path_warehouse.replace(TABLE, make_df(spark, SCHEMA, [(1, "a")]))
    assert sorted_rows(
        special_path_warehouse.replace(TABLE, make_df(spark, SCHEMA, [(2, "b")]))
    ) == [(2, "b")]


@pytest.mark.parametrize("name", ["items", "../x.y", "a.b.c", "a.b; DROP TABLE c"])
def test_rejects_invalid_table_names(spark, warehouse, name):
    with pytest.raises(ValueError):
        warehouse.replace(name, make_df(spark, SCHEMA, []))


def test_read_raises_if_table_is_missing(warehouse):
    with pytest.raises(LookupError, match=TABLE):
        warehouse.read(TABLE)
