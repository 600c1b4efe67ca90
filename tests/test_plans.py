"""Tests for the physical plan properties that jobs need to scale to large tables."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame

from showledger.model import PAYMENTS
from showledger.operators import ingest, rules
from showledger.plans.gold import CONTENT_MART, MARTS
from showledger.queries import reports
from showledger.queries.dataset import Dataset
from showledger.toolkit.checkpoints import (
    checkpointed,
    coalesce_for_write,
    get_checkpoint_dir,
)
from tests.support import settings

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
JIT_METHOD_LIMIT = 8000


@pytest.fixture
def plan(capsys):
    def explain(df: DataFrame, mode: str = "formatted") -> str:
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def data(spark, awkward_dataset) -> Dataset:
    return Dataset(spark, awkward_dataset)


def test_mart_prunes_unused_columns(data, plan):
    plan_text = plan(CONTENT_MART.compute(*data.silver(*CONTENT_MART.inputs)))
    assert re.findall("ReadSchema: (.*)", plan_text) == [
        "struct<log_id:bigint,user_id:string,content_id:string,watch_time_m:int>",
        "struct<content_id:string,genre:string>",
    ]


def test_cleaning_and_rule_predicates_are_pushed_down(data, plan):
    plan_text = plan(rules.AMOUNT_RULE.violations(*data.silver(PAYMENTS), {}))
    assert re.search(
        r"PushedFilters: .*IsNotNull\(payment_id\).*LessThan\(amount,0", plan_text
    )


@pytest.mark.parametrize("mart", MARTS, ids=lambda mart: mart.subject)
def test_mart_does_not_broadcast_large_tables(data, plan, large_tables, mart):
    plan_text = plan(mart.compute(*data.silver(*mart.inputs)), "simple")
    assert not re.search("Cartesian|NestedLoop|Python", plan_text)
    assert all(
        "LocalTableScan" in line
        for line in re.findall("BroadcastExchange.*\n(.*)", plan_text)
    )


def test_aqe_splits_skewed_join_without_precounting_keys(spark, plan, large_tables):
    skewed_key = "string(if(id % 3 = 0, 0, id)) AS content_id"
    views = spark.range(60_000).selectExpr(
        skewed_key, "string(id) AS user_id", "1 AS watch_time_m"
    )
    content = spark.range(60_000).selectExpr(
        "string(id) AS content_id", "'Drama' AS genre"
    )
    skew_join_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with settings(spark, skew_join_conf):
        mart = CONTENT_MART.compute(views, content)
        assert mart.collect() == [("Drama", 60_000, 60_000)]
    assert "skew=true" in plan(mart, "simple")


def test_top_n_limit_is_applied_before_shuffle(spark, awkward_dataset, plan):
    plan_text = plan(reports.top_titles_by_genre(spark, awkward_dataset), "simple")
    assert re.search("WindowGroupLimit.*Partial", plan_text)


@pytest.mark.parametrize("parse", [ingest.typed_records, ingest.infer_column_types])
def test_parser_codegen_stays_below_jit_method_limit(spark, data, plan, parse):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan_text = plan(parse(data.csv_files()), "codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan_text)))
        < JIT_METHOD_LIMIT
    )


def test_only_small_inputs_of_known_size_are_coalesced(spark):
    sized_df = checkpointed(spark.range(5000))
    cores = spark.sparkContext.defaultParallelism
    unsized_df = sized_df.rdd.toDF(sized_df.schema)
    num_partitions = 5 * cores
    coalesced_df = coalesce_for_write(sized_df.repartition(num_partitions, "id"))
    assert (coalesced_df.rdd.getNumPartitions(), coalesced_df.count()) == (cores, 5000)
    assert (
        coalesce_for_write(
            unsized_df.repartition(num_partitions, "id")
        ).rdd.getNumPartitions()
        == num_partitions
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "400"}):
        assert (
            coalesce_for_write(
                sized_df.repartition(num_partitions, "id")
            ).rdd.getNumPartitions()
            == num_partitions
        )


def test_checkpoints_are_written_to_configured_directory(spark, tmp_path):
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with settings(spark, allow_core_confs), settings(
        spark, {"spark.checkpoint.dir": str(tmp_path)}
    ):
        files = checkpointed(spark.range(10)).inputFiles()
    assert files and all(str(tmp_path) in path for path in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
