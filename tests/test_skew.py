"""Test that results stay correct and partitions stay balanced when keys are skewed."""

from __future__ import annotations

import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from showledger.toolkit.sequences import consecutive_pairs, with_row_number
from showledger.toolkit.skew import HotKeys, lookup_join
from tests.support import assert_same_rows, make_df, settings


@pytest.fixture
def rows():
    rng = random.Random(3)
    keys = ["hot"] * 20 + [None] * 15 + [f"k{n}" for n in range(35)]
    return [(rng.choice(keys), rng.randrange(150)) for _ in range(600)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, large_tables, rows, how):
    facts_df = make_df(spark, "key string, value int", rows)
    lookup_df = make_df(
        spark, "key string, label int", [("hot", 1), ("hot", 2), ("k1", 3), (None, 4)]
    )
    assert_same_rows(
        lookup_join(facts_df, lookup_df, "key", how),
        facts_df.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize("typical_key", ["hot", "absent"])
def test_stream_static_join_shuffles_only_micro_batch(
    spark, large_tables, rows, tmp_path, capsys, typical_key
):
    facts_df = make_df(spark, "key string, value int", rows)
    facts_df.repartition(2).write.parquet(f"{tmp_path}/facts")
    reader = spark.readStream.schema(facts_df.schema).option("maxFilesPerTrigger", 1)
    lookup_df = make_df(
        spark, "key string, label int", [("hot", 1), ("hot", 2), ("k1", 3), (None, 4)]
    )
    key_counts_df = make_df(spark, "key string, count long", [(typical_key, 1000)])
    joined_df = lookup_join(
        reader.parquet(f"{tmp_path}/facts"), lookup_df, "key", key_counts=key_counts_df
    )
    writer = joined_df.writeStream.trigger(availableNow=True)
    query = writer.start(
        f"{tmp_path}/joined", "parquet", checkpointLocation=f"{tmp_path}/state"
    )
    query.awaitTermination()
    query.explain()
    final_plan, _, _ = capsys.readouterr().out.partition("== Initial Plan ==")
    assert final_plan.count("Exchange hashpartitioning") == 1
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/joined"), facts_df.join(lookup_df, "key")
    )


def test_duplicate_rows_are_distributed_across_partitions(spark, large_tables):
    join_key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("key")
    facts_df = spark.range(30_000, numPartitions=64).select(join_key)
    lookup_df = spark.range(-1, 30_000).select(
        F.col("id").alias("key"), F.col("id").alias("label")
    )
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, no_aqe_conf):
        partition_counts = (
            lookup_join(facts_df, lookup_df, "key")
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    partition_sizes = [row["count"] for row in partition_counts]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 3_000


def test_salting_is_deterministic_when_task_retry_reorders_rows(
    spark, large_tables, rows
):
    facts_df = make_df(spark, "key string, value int", rows).repartition(3, "value")
    hot_keys = HotKeys.find(facts_df, "key")
    sorted_dfs = (
        facts_df.sortWithinPartitions("value", ascending=ascending)
        for ascending in (True, False)
    )
    assert_same_rows(*map(hot_keys.scatter, sorted_dfs))


def test_only_keys_above_skew_threshold_are_hot(spark, large_tables, rows):
    hot_keys = HotKeys.find(make_df(spark, "key string, value int", rows), "key")
    assert {key for key, _ in hot_keys.slices.collect()} == {"hot", None}
    assert HotKeys.find(spark.range(0), "id") is None
    assert HotKeys.find(spark.range(100), "id") is None


def test_consecutive_pairs_span_hot_key_range_boundaries(spark, large_tables, rows):
    pairs_df = consecutive_pairs(
        make_df(spark, "key string, value int", rows), "key", ["value"]
    )
    expected = [
        (key, *pair)
        for key in {key for key, _ in rows}
        for pair in pairwise(sorted({value for k, value in rows if k == key}))
    ]
    assert_same_rows(
        pairs_df.selectExpr("key", "earlier.value AS a", "later.value AS b"), expected
    )


def test_row_numbers_are_contiguous_across_hot_key_ranges(spark, large_tables, rows):
    df = make_df(spark, "key string, value int", rows)
    expected = [
        (key, value, row_number)
        for key in {key for key, _ in rows}
        for row_number, value in enumerate(
            sorted((v for k, v in rows if k == key), reverse=True), 1
        )
    ]
    assert_same_rows(with_row_number(df, "key", [F.desc("value")], "number"), expected)
