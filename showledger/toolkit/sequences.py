"""Skew-aware window operations that avoid sorting a large group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showledger.toolkit.checkpoints import checkpointed
from showledger.toolkit.frames import union_by_name
from showledger.toolkit.skew import HotKeys


def consecutive_pairs(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return pairs of consecutive distinct rows per key as the structs ``earlier`` and ``later``.

    The structs contain the ``order_by`` columns. Non-skewed keys use a single window. Hot keys are
    range-partitioned: pairs are built within each range, and across range boundaries from the
    first and last row of each range.
    """
    keyed_df = df.select(key, F.struct(*order_by).alias("later"))
    hot_keys = HotKeys.find(keyed_df, key)
    if hot_keys is None:
        return _pair_with_previous(keyed_df, key)

    hot_df, other_df = hot_keys.partition(keyed_df)
    partitioned_df = _with_range_partition_id(hot_df.distinct(), key, "later")
    previous_range_end = F.lag("last").over(Window.partitionBy(key).orderBy("_range"))
    boundary_pairs = (
        partitioned_df.groupBy(key, "_range")
        .agg(F.min("later").alias("later"), F.max("later").alias("last"))
        .select(key, "later", previous_range_end.alias("earlier"))
        .filter(F.col("earlier").isNotNull())
    )
    within_range_pairs = _pair_with_previous(partitioned_df, key, "_range").drop(
        "_range"
    )
    return union_by_name(
        [_pair_with_previous(other_df, key), within_range_pairs, boundary_pairs]
    )


def with_row_number(
    df: DataFrame, key: str, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a 1-based row number per key. Hot keys are numbered per range partition, then offset."""

    def add_row_number(input_df: DataFrame, *partition_by: str) -> DataFrame:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return input_df.withColumn(output_col, F.row_number().over(window))

    hot_keys = HotKeys.find(df, key)
    if hot_keys is None:
        return add_row_number(df, key)

    hot_df, other_df = hot_keys.partition(df)
    partitioned_df = _with_range_partition_id(hot_df, key, *order_by)
    offset = F.sum("count").over(Window.partitionBy(key).orderBy("_range")) - F.col(
        "count"
    )
    offsets_df = (
        partitioned_df.groupBy(key, "_range")
        .count()
        .select(key, "_range", offset.alias("_before"))
    )
    numbered_hot_df = (
        add_row_number(partitioned_df, key, "_range")
        .withColumn("_group", F.struct(key, "_range"))
        .join(
            offsets_df.select(F.struct(key, "_range").alias("_group"), "_before"),
            "_group",
        )
        .select(*df.columns, (F.col(output_col) + F.col("_before")).alias(output_col))
    )
    return union_by_name([add_row_number(other_df, key), numbered_hot_df])


def top_n_per_group(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], places: int
) -> DataFrame:
    """Return the top ``places`` rows of each group, with their rank in the ``place`` column.

    Spark applies the per-group limit within each task before the shuffle, so large groups do not
    cause skew.
    """
    rank = F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= places)


def _with_range_partition_id(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition ``df`` and add the partition ID as ``_range``, ascending with the sort order.

    Spark picks range boundaries by random sampling, so checkpoint the result to keep them stable.
    """
    partitioned_df = df.repartitionByRange(*order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    return checkpointed(partitioned_df)


def _pair_with_previous(df: DataFrame, *partition_by: str) -> DataFrame:
    # IDs often share a prefix. A leading hash lets the sort distinguish groups by prefix comparison.
    window = Window.partitionBy(F.xxhash64(*partition_by), *partition_by).orderBy(
        "later"
    )
    return (
        df.repartition(*partition_by)
        .withColumn("earlier", F.lag("later").over(window))
        .filter(F.col("earlier") != F.col("later"))
    )
