"""Checkpointing of intermediate results to shared storage, so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from showledger.toolkit.filesystem import FileSystem
from showledger.toolkit.sizing import estimate_table_sizes

CheckpointFn = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_PARTITIONS = 2**31 - 1


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    Falls back to the SparkContext's checkpoint directory. If neither is set, a local session gets
    a temporary directory and any other session raises an error.
    """
    sc = spark.sparkContext
    if configured_dir := spark.conf.get("spark.checkpoint.dir", None):
        return f"{configured_dir.rstrip('/')}/showledger-{sc.applicationId}"
    if sc.getCheckpointDir() is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="showledger-"))
    return sc.getCheckpointDir()


def checkpointed(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in the checkpoint directory, truncating the lineage.

    Unlike ``DataFrame.checkpoint``, Parquet gives the optimizer the actual size of the result, so
    joins in later iterations are planned from accurate statistics rather than compounded estimates.
    """
    return _materialize_to_parquet(get_checkpoint_dir(rows.sparkSession), rows)


def coalesce_for_write(rows: DataFrame) -> DataFrame:
    """Coalesce partitions, without a shuffle, to avoid writing many small files.

    The target is one partition per core or one per input split of the source tables, whichever is
    greater. Large inputs and inputs of unknown size therefore keep all their partitions.
    """
    spark = rows.sparkSession
    input_bytes = sum(estimate_table_sizes(rows))
    num_splits = min(
        1 + input_bytes // spark._jconf.filesMaxPartitionBytes(), _MAX_PARTITIONS
    )
    return rows.coalesce(max(num_splits, spark.sparkContext.defaultParallelism))


def checkpoint_bucketed(
    rows: DataFrame, keys: Sequence[str], num_buckets: int
) -> DataFrame:
    """Checkpoint ``rows`` bucketed by ``keys``, so joins on those keys shuffle only the other side.

    Spark only supports bucketing for catalog tables, so one is created and then dropped. The
    returned DataFrame retains the bucketing.
    """
    spark = rows.sparkSession
    table_name = f"buckets_{uuid.uuid4().hex}"
    writer = rows.repartition(num_buckets, *keys).write.bucketBy(num_buckets, *keys)
    writer.saveAsTable(
        table_name, "parquet", path=f"{get_checkpoint_dir(spark)}/{table_name}"
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def scratch_tables(
    spark: SparkSession, compact: bool = False
) -> Iterator[CheckpointFn]:
    """Yield a checkpoint function whose output is deleted when the context exits.

    Use ``checkpointed`` for results that must outlive the context. Checkpointing truncates lineage,
    so each step's shuffle files are cleaned up as soon as it finishes. With ``compact``, every table
    goes through ``coalesce_for_write``, which suits jobs whose steps vary widely in size.
    """
    checkpoint_dir = get_checkpoint_dir(spark)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    fs = FileSystem(spark, checkpoint_dir)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        scratch_dir = fs.new_location(f"{checkpoint_dir}/scratch-")
        yield lambda rows: _materialize_to_parquet(
            scratch_dir, coalesce_for_write(rows) if compact else rows
        )
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
        fs.discard_own()


def _materialize_to_parquet(directory: str, rows: DataFrame) -> DataFrame:
    location = f"{directory}/step-{uuid.uuid4().hex}"
    rows.write.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)
