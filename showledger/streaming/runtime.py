"""Helpers for running checkpointed, restartable streaming queries.

Each stream stores its checkpoint in the warehouse under the stream's name. Spark may deliver a
micro-batch more than once, so every sink here is idempotent: writes are keyed by batch ID.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from showledger.sources.warehouse import Snapshot, Warehouse, conform_to_schema
from showledger.toolkit.concurrency import map_concurrently
from showledger.toolkit.filesystem import FileSystem
from showledger.toolkit.sizing import session_settings

BATCH_COLUMN = "batch"

_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager[None]:
    """Use the RocksDB state store for streams started in this context.

    Existing session settings take precedence. Spark's default provider keeps all state on the
    executor heap, which does not scale to one state entry per row.
    """
    defaults = {
        name: v
        for name, v in _ROCKSDB_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }
    return session_settings(spark, defaults)


def stream_folder(warehouse: Warehouse, name: str) -> str:
    return f"{warehouse.root}/_streams/{name}"


def configure_stream_writer(
    writer: DataStreamWriter, warehouse: Warehouse, name: str, interval: str | None
) -> DataStreamWriter:
    """Set the checkpoint location and trigger.

    ``interval`` is a processing-time interval such as "5 minutes". If it is None, the query
    processes all available data and stops.
    """
    writer = writer.option("checkpointLocation", stream_folder(warehouse, name))
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def for_each_batch(
    rows: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    name: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a streaming query that calls ``batch_fn`` with each micro-batch and its ID."""
    writer = configure_stream_writer(
        rows.writeStream.outputMode("update"), warehouse, name, interval
    )
    return writer.foreachBatch(batch_fn).start()


def await_streams(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the rest before raising."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def batch_partition_value(batch_id: int) -> str:
    """Zero-pad the batch ID so that partition values sort in batch order."""
    return f"{batch_id:012d}"


def write_batch(
    warehouse: Warehouse, table: str, batch_id: int, rows: DataFrame
) -> Snapshot:
    """Write ``rows`` to the table's partition for ``batch_id``, replacing any earlier attempt."""
    snapshot = warehouse.stage(table, rows)
    warehouse.publish_partitions(
        table, BATCH_COLUMN, {batch_partition_value(batch_id): snapshot}
    )
    return snapshot


def append_batch(
    warehouse: Warehouse, table: str, rows: DataFrame, batch_id: int
) -> None:
    """Append a micro-batch to an unpartitioned table exactly once.

    The stream must have the same name as the table. The batch is staged and its path recorded in a
    marker file in the checkpoint directory, then its files are moved into the table. A retry finds
    the marker and moves any remaining files.
    """
    fs = FileSystem(warehouse.spark, warehouse.root)
    marker_path = (
        f"{stream_folder(warehouse, table)}/written/{batch_partition_value(batch_id)}"
    )
    if not fs.exists(marker_path):
        conformed_df = conform_to_schema(rows, warehouse.read(table).schema)
        fs.add_file(marker_path, warehouse.stage(table, conformed_df).location)
    staging_dir = fs.read_text(marker_path)
    table_dir = warehouse.location(table)
    for name in fs.names_in(staging_dir):
        if name.endswith(".parquet"):
            fs.move_file(f"{staging_dir}/{name}", f"{table_dir}/{name}")
    warehouse.spark.catalog.refreshTable(warehouse.catalog_name(table))


def write_batch_tables(
    warehouse: Warehouse, batch_id: int, rows: Mapping[str, DataFrame]
) -> None:
    """Run ``write_batch`` for several tables concurrently."""
    map_concurrently(
        warehouse.spark, lambda t: write_batch(warehouse, t, batch_id, rows[t]), rows
    )


def read_batches(
    warehouse: Warehouse, table: str, first_id: int, last_id: int
) -> DataFrame:
    """Read the rows written by batches ``first_id`` through ``last_id``, inclusive."""
    in_range = F.col(BATCH_COLUMN).between(
        batch_partition_value(first_id), batch_partition_value(last_id)
    )
    return warehouse.read(table).filter(in_range).drop(BATCH_COLUMN)
