"""Hot key detection and salted joins for skewed data.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a
shuffle, which is not the case when one side is aggregated on the join key. These helpers salt the
hot keys explicitly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showledger.toolkit.checkpoints import checkpoint_bucketed

ROWS_PER_TASK_SETTING = "spark.showledger.hotKey.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 50_000

SALT_COLUMN = "_salt"
_SALT_BUCKETS_COLUMN = "_slices"
# Salt buckets hash to arbitrary tasks, so several per task are needed to balance the load.
_SALT_BUCKETS_PER_TASK = 4


def is_broadcastable(df: DataFrame, share: float = 1.0) -> bool:
    """Return whether the estimated size is at most ``share`` times the broadcast threshold."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold() * share
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def target_partition_count(df: DataFrame) -> int:
    """Return the partition count to request when AQE must not coalesce partitions."""
    spark = df.sparkSession
    shuffle_partitions = spark._jconf.numShufflePartitions()
    return (
        min(shuffle_partitions, spark.sparkContext.defaultParallelism)
        if is_broadcastable(df)
        else shuffle_partitions
    )


@dataclass(frozen=True)
class HotKeys:
    """The skewed values of a key column and the number of salt buckets for each."""

    key: str
    slices: DataFrame

    @classmethod
    def find(
        cls, df: DataFrame, key: str, weight_col: str | None = None
    ) -> HotKeys | None:
        """Detect hot keys from exact counts, including null. Return None if there are none.

        A key is hot if its row count exceeds both the average per task and ``ROWS_PER_TASK_SETTING``.
        With n tasks, fewer than n keys can be hot, so the result is safe to collect and broadcast.
        For pre-aggregated input, ``weight_col`` holds the number of rows that each row represents.
        """
        if not weight_col and is_broadcastable(df, share=0.1):
            return None
        spark = df.sparkSession
        num_tasks = (
            spark._jconf.numShufflePartitions()
            if weight_col
            else target_partition_count(df)
        )
        # The rollup total has a null key. Arrow accepts a null struct only if its fields are nullable.
        nullable_type = df.schema[key].dataType.simpleString()
        counts = (
            df.withColumn("_hot_key", F.col(key).cast(nullable_type))
            .rollup("_hot_key")
            .agg(
                F.sum(weight_col or F.lit(1)).alias("count"),
                F.grouping_id().alias("is_total"),
            )
            .orderBy(F.desc("is_total"), F.desc("count"))
            .limit(1 + num_tasks)
            .toArrow()
        )
        total, *top_counts = counts["count"].to_pylist() or [0]
        min_rows = int(
            spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
        )
        num_hot_keys = sum(
            count > max(min_rows, total / num_tasks) for count in top_counts
        )
        if not num_hot_keys:
            return None
        num_buckets = F.ceil(
            F.col("count") / total * num_tasks * _SALT_BUCKETS_PER_TASK
        ).cast("int")
        hot_keys_df = spark.createDataFrame(counts.slice(1, num_hot_keys))
        return cls(
            key, hot_keys_df.select("_hot_key", num_buckets.alias(_SALT_BUCKETS_COLUMN))
        )

    def partition(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with a hot key and all remaining rows."""
        return self._join(df, "left_semi"), self._join(df, "left_anti")

    def scatter(self, df: DataFrame) -> DataFrame:
        """Add ``SALT_COLUMN``, distributing each hot key's rows across its salt buckets."""
        return self._join(df, "left").select(
            *df.columns, _assign_salt(df, _salt_bucket_count())
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Add ``SALT_COLUMN``, replicating each hot key's rows once per salt bucket."""
        return self._join(df, "left").select(
            *df.columns, _explode_salts(_salt_bucket_count())
        )

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        join_condition = F.col(self.key).eqNullSafe(F.col("_hot_key"))
        return df.join(F.broadcast(self.slices), join_condition, how)


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Equi-join a skewed fact table to a lookup table that has few rows per key.

    Supports inner, left, semi and anti joins. A broadcastable lookup needs no shuffle, so skew does
    not matter. For larger lookups, hot keys are salted: their fact rows are spread across several
    tasks and their lookup rows are replicated to each.

    Detecting hot keys costs a scan of ``fact_df`` unless ``key_counts`` provides a ``count`` of fact
    rows per key. A stream cannot be counted, so it needs counts from a representative period. For
    streams, a large lookup is bucketed once so that each micro-batch shuffles only its own rows.
    """
    fact_columns, join_keys = fact_df.columns, [key]
    find_args = (fact_df, key) if key_counts is None else (key_counts, key, "count")
    if not is_broadcastable(lookup_df):
        if hot_keys := HotKeys.find(*find_args):
            fact_df = hot_keys.scatter(fact_df)
            lookup_df = hot_keys.replicate(lookup_df)
            join_keys = [key, SALT_COLUMN]
        if fact_df.isStreaming:
            lookup_df = checkpoint_bucketed(
                lookup_df, join_keys, target_partition_count(lookup_df)
            )
    joined_df = fact_df.join(lookup_df, join_keys, how)
    return joined_df.select(
        *fact_columns,
        *(c for c in joined_df.columns if c not in (*fact_columns, SALT_COLUMN)),
    )


def _salt_bucket_count() -> Column:
    return F.coalesce(F.col(_SALT_BUCKETS_COLUMN), F.lit(1))


def _assign_salt(df: DataFrame, num_buckets: Column) -> Column:
    """Derive a salt from each row's values and partition ID, independent of row order.

    This is deterministic across task retries and still spreads duplicates from different partitions.
    """
    row_hash = F.xxhash64(F.spark_partition_id(), *df.columns)
    return (
        F.when(num_buckets > 1, F.pmod(row_hash, num_buckets).cast("int"))
        .otherwise(0)
        .alias(SALT_COLUMN)
    )


def _explode_salts(num_buckets: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_buckets - 1)).alias(SALT_COLUMN)
