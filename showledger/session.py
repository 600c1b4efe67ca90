"""Spark session creation and configuration."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings only tune performance; they do not affect results.
_STARTUP_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_DEFAULT_SETTINGS = {
    # Let iterative jobs reuse compiled code for repeated stages.
    "spark.sql.codegen.useIdInClassName": "false",
    # Keep one sketch per genre and month in memory to avoid a sort-based aggregation of all views.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # Exact distinct counts retain one state entry per key indefinitely, so store state on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session using the ``spark-submit`` config, which overrides our defaults."""
    builder = SparkSession.builder.appName("showledger")
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for name, value in _DEFAULT_SETTINGS.items():
        if not spark_conf.contains(name):
            spark.conf.set(name, value)
    return spark


def local_session(cores: int, memory: str = "8g") -> SparkSession:
    """Get or create a local-mode session tuned for a few small input files."""
    return get_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": memory,
            "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC -Xms{memory}",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": str(cores),
            "spark.sql.files.openCostInBytes": "256k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        }
    )
