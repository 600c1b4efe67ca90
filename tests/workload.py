"""Helpers that collect task metrics for a block of Spark jobs from its event log."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from showledger.toolkit.checkpoints import checkpointed
from showledger.toolkit.sizing import TASK_BYTES_SETTING

# Treat a small table as large. Without explicit partition sizing, Spark would process it in one task.
SMALL_TASK_CONF = {
    TASK_BYTES_SETTING: "64k",
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.files.minPartitionNum": "1",
}


@dataclass(frozen=True)
class Task:
    rows_scanned: int
    rows_received: int
    rows_sent: int
    peak_memory: int


@contextmanager
def recorded_tasks(spark: SparkSession, log_dir: Path) -> Iterator[list[Task]]:
    """Record metrics for tasks run inside the block. The yielded list is populated on exit."""
    jvm = spark._jvm
    spark_context = spark._jsc.sc()
    log_name = uuid.uuid4().hex
    conf = spark_context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    log_dir_uri = jvm.java.net.URI(log_dir.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name, jvm.scala.Option.empty(), log_dir_uri, conf
    )
    tasks: list[Task] = []
    spark_context.listenerBus().waitUntilEmpty()
    listener.start()
    spark_context.addSparkListener(listener)
    try:
        yield tasks
    finally:
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.removeSparkListener(listener)
        listener.stop()
    for line in (log_dir / log_name).read_bytes().splitlines():
        if metrics := json.loads(line).get("Task Metrics"):
            input_rows = metrics["Input Metrics"]["Records Read"]
            shuffle_read_rows = metrics["Shuffle Read Metrics"]["Total Records Read"]
            shuffle_write_rows = metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            tasks.append(
                Task(
                    input_rows,
                    shuffle_read_rows,
                    shuffle_write_rows,
                    metrics["Peak Execution Memory"],
                )
            )


def max_task_input_rows(tasks: list[Task]) -> int:
    return max(task.rows_scanned + task.rows_received for task in tasks)


def make_synthetic_views(spark: SparkSession, num_rows: int) -> DataFrame:
    """Generate synthetic viewing logs for 500 users and 200 pseudorandomly assigned titles."""
    return checkpointed(
        spark.range(num_rows, numPartitions=16).selectExpr(
            "id AS log_id",
            "concat('u', id % 500) AS user_id",
            "concat('c', pmod(hash(id), 200)) AS content_id",
            "date_add(DATE '2025-01-01', int(id % 97)) AS date",
        )
    )
