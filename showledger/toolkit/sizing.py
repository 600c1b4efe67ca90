"""Partition sizing that bounds task size by scaling the number of tasks with the input."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

TASK_BYTES_SETTING = "spark.showledger.bytesPerTask"
DEFAULT_TASK_BYTES = 16 << 20

# Shuffle data is a few times larger than the same rows in Parquet.
_SHUFFLE_EXPANSION_FACTOR = 4
_PARTITION_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize",
)


@contextmanager
def session_settings(
    spark: SparkSession, overrides: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override session settings for jobs and streams started in this context."""
    previous_values = {name: spark.conf.get(name, None) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def limit_task_size(*inputs: DataFrame) -> AbstractContextManager[None]:
    """Limit the input of each task in this context to roughly ``TASK_BYTES_SETTING`` bytes.

    Spark sizes tasks by compressed bytes, but narrow rows of IDs can be up to 30 times larger in a
    hash table or sort. This reduces the scan split size and scales the shuffle partition count with
    the source tables of ``inputs``. Unlike ``repartition``, it preserves map-side partial
    aggregation, which mitigates skew. Session settings that already give smaller tasks are kept.

    Only computation triggered in the context is affected, so call ``checkpointed`` before it exits.
    """
    spark = inputs[0].sparkSession
    task_bytes = _parse_byte_size(
        spark, spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES))
    )
    overrides = {
        name: min(task_bytes, _parse_byte_size(spark, spark.conf.get(name)))
        for name in _PARTITION_SIZE_SETTINGS
    }
    num_partitions = (
        sum(map(_sum_known_table_sizes, inputs))
        * _SHUFFLE_EXPANSION_FACTOR
        // task_bytes
    )
    if num_partitions > spark._jconf.numShufflePartitions():
        overrides["spark.sql.shuffle.partitions"] = num_partitions
        overrides["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = (
            num_partitions
        )
    return session_settings(spark, overrides)


def estimate_table_sizes(rows: DataFrame) -> list[int]:
    """Return the estimated size in bytes of each source table of ``rows``.

    Tables without statistics report Spark's default size, which is very large.
    """
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return [
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    ]


def _sum_known_table_sizes(rows: DataFrame) -> int:
    default_size = rows.sparkSession._jconf.defaultSizeInBytes()
    return sum(size for size in estimate_table_sizes(rows) if size < default_size)


def _parse_byte_size(spark: SparkSession, size: str) -> int:
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)
