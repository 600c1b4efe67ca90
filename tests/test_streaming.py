"""Test that streaming results match batch results regardless of micro-batch boundaries or restarts."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from showledger.model import CONTENT, PAYMENTS, SUBSCRIPTIONS, USERS, VIEWING_LOGS
from showledger.operators.cleaning import clean
from showledger.plans.audit import REJECTED_ROWS_TABLE
from showledger.plans.gold import CONTENT_MART, REVENUE_MART
from showledger.queries.dataset import Dataset
from showledger.sources.warehouse import Warehouse
from showledger.streaming import layers, marts
from showledger.streaming.runtime import await_streams
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_table,
    reopen_warehouse,
    sorted_rows,
    run_sql,
    settings,
    write_dataset,
)


def silver_stream(dataset: Dataset, entity):
    return clean(entity, dataset.bronze_stream(entity, files_per_batch=1))


def files(warehouse, dataset):
    await_streams(
        layers.ingest_files(warehouse, dataset.landing_stream(files_per_batch=1))
    )
    return layers.ingest_report(warehouse)


def cleaning(warehouse, dataset):
    logs_df = dataset.bronze_stream(VIEWING_LOGS, files_per_batch=1)
    await_streams(layers.start_silver_stream(warehouse, VIEWING_LOGS, logs_df))
    return warehouse.read(VIEWING_LOGS.silver_table)


def auditing(warehouse, dataset):
    streams = {
        e: dataset.bronze_stream(e, 1) for e in (SUBSCRIPTIONS, PAYMENTS, VIEWING_LOGS)
    }
    await_streams(
        *layers.start_audit_streams(warehouse, streams, dataset.silver_layer(USERS))
    )
    return warehouse.read(REJECTED_ROWS_TABLE).select("rule_name", "row_data")


def genres(warehouse, dataset):
    logs_df = silver_stream(dataset, VIEWING_LOGS)
    await_streams(
        marts.maintain_content_metrics(
            warehouse, logs_df, *dataset.silver(CONTENT, VIEWING_LOGS)
        )
    )
    return warehouse.read(CONTENT_MART.table)


def revenue(warehouse, dataset):
    streams = silver_stream(dataset, PAYMENTS), silver_stream(dataset, SUBSCRIPTIONS)
    await_streams(*marts.maintain_revenue_metrics(warehouse, *streams))
    return warehouse.read(REVENUE_MART.table)


def days(warehouse, dataset):
    await_streams(
        marts.maintain_daily_viewing(warehouse, silver_stream(dataset, VIEWING_LOGS))
    )
    return warehouse.read(marts.DAILY_VIEWING_TABLE)


EXPECTED_QUERIES = {
    files: "SELECT * FROM staged_files",
    cleaning: "SELECT * FROM clean_viewing_logs",
    auditing: "SELECT rule_name, row_data FROM silver_violations"
    " WHERE table_name NOT IN ('silver.users', 'silver.content')",
    genres: "SELECT * FROM content_mart",
    revenue: "SELECT * FROM revenue_mart",
    days: "SELECT * FROM daily_viewing",
}


@pytest.mark.parametrize("catch_up", EXPECTED_QUERIES, ids=lambda job: job.__name__)
def test_stream_resumes_and_replays_batch_idempotently(spark, tmp_path, catch_up):
    tables = generate_edge_case_tables(seed=2)
    static_tables = {
        name: tables.pop(name) for name in ("bronze_users", "bronze_content")
    }
    first_batch, second_batch, third_batch = (
        {name: rows[n::3] for name, rows in tables.items()} for n in range(3)
    )
    dataset = Dataset(
        spark, write_dataset(tmp_path / "input", first_batch | static_tables)
    )
    write_dataset(Path(dataset.folder), second_batch)
    warehouse = reopen_warehouse(Warehouse(spark, str(tmp_path / "warehouse")))
    assert_same_table(
        catch_up(warehouse, dataset),
        run_sql(dataset.folder, EXPECTED_QUERIES[catch_up]),
    )

    # Simulate a crash after the second batch is written but before Spark commits it to the checkpoint.
    commit_files = [*tmp_path.glob("warehouse/_streams/*/commits/*1*")]
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()
    write_dataset(Path(dataset.folder), third_batch)
    warehouse = reopen_warehouse(warehouse)
    assert_same_table(
        catch_up(warehouse, dataset),
        run_sql(dataset.folder, EXPECTED_QUERIES[catch_up]),
    )


def test_silver_stream_preserves_existing_rows_across_restart(
    spark, warehouse, tmp_path
):
    def make_logs(*log_ids: int) -> dict[str, list[tuple]]:
        return {"bronze_viewing_logs": [(log_id, *[None] * 6) for log_id in log_ids]}

    initial_dataset = Dataset(
        spark, write_dataset(tmp_path / "earlier", make_logs(1, 2))
    )
    warehouse.create(VIEWING_LOGS.silver_table, *initial_dataset.silver(VIEWING_LOGS))
    for log_id in (3, 4):
        dataset = Dataset(
            spark, write_dataset(tmp_path / "arriving", make_logs(log_id))
        )
        stored_df = cleaning(reopen_warehouse(warehouse), dataset).select("log_id")
        assert sorted_rows(stored_df) == [(n,) for n in range(1, log_id + 1)]
    assert (
        warehouse.location(VIEWING_LOGS.silver_table) not in warehouse.unused_folders()
    )


def test_revenue_stream_cost_per_batch_stays_constant(spark, warehouse, tmp_path):
    subscriptions = [(n, f"u{n}", *[None] * 4) for n in range(50)]
    for batch in range(20):
        payments = [
            (n, n, 1, date(2000 + batch, 1, 1), None, None, None) for n in range(50)
        ]
        tables = {
            "bronze_payments": payments * 3,
            "bronze_subscriptions": subscriptions * (batch == 0),
        }
        dataset = Dataset(spark, write_dataset(tmp_path, tables))
    streams = silver_stream(dataset, PAYMENTS), silver_stream(dataset, SUBSCRIPTIONS)
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        join_query, aggregation_query = marts.maintain_revenue_metrics(
            warehouse, *streams
        )
        await_streams(aggregation_query)

    batch_metrics = [
        (p.numInputRows, p.stateOperators[0].numRowsUpdated)
        for p in join_query.recentProgress
    ]
    assert batch_metrics[1:] == [(150, 50)] * 19
    assert (
        sum(progress.numInputRows for progress in aggregation_query.recentProgress)
        == 20 * 50
    )
    assert_same_table(
        warehouse.read(REVENUE_MART.table),
        run_sql(dataset.folder, EXPECTED_QUERIES[revenue]),
    )


def test_running_stream_updates_mart_as_files_arrive(spark, warehouse, tmp_path):
    logs = generate_edge_case_tables(seed=2)["bronze_viewing_logs"]
    dataset = Dataset(
        spark, write_dataset(tmp_path, {"bronze_viewing_logs": logs[:400]})
    )
    stream = silver_stream(dataset, VIEWING_LOGS)
    query = marts.maintain_daily_viewing(warehouse, stream, every="200 milliseconds")
    try:
        for incoming_logs in ([], logs[300:]):
            write_dataset(tmp_path, {"bronze_viewing_logs": incoming_logs})
            # The first call may return based on a file listing taken just before the new file appeared.
            query.processAllAvailable()
            query.processAllAvailable()
            expected = run_sql(dataset.folder, EXPECTED_QUERIES[days])
            assert_same_table(warehouse.read(marts.DAILY_VIEWING_TABLE), expected)
    finally:
        query.stop()


def test_deduplication_state_uses_rocksdb_without_session_config(
    spark, warehouse, tmp_path
):
    logs = [(n, None, "c", None, 2, date(2025, 1, 1), "Yes") for n in range(100)]
    unconfigured_session = spark.newSession()
    unconfigured_session.conf.unset("spark.sql.streaming.stateStore.providerClass")
    dataset = Dataset(
        unconfigured_session,
        write_dataset(tmp_path, {"bronze_viewing_logs": logs + logs[:1] * 25_000}),
    )
    query = marts.maintain_daily_viewing(
        warehouse, silver_stream(dataset, VIEWING_LOGS)
    )
    await_streams(query)

    (state_operator,) = query.recentProgress[0].stateOperators
    assert (
        state_operator.operatorName == "dedupe"
        and state_operator.customMetrics["rocksdbPutCount"] >= 100
    )
    assert state_operator.customMetrics["numDroppedDuplicateRows"] < 10
    assert sorted_rows(warehouse.read(marts.DAILY_VIEWING_TABLE)) == [
        (date(2025, 1, 1), 100, 200, 100)
    ]
    assert (
        unconfigured_session.conf.get(
            "spark.sql.streaming.stateStore.providerClass", None
        )
        is None
    )


def test_silver_stream_rejects_users_entity(spark, warehouse, empty_dataset):
    users_df = Dataset(spark, empty_dataset).bronze_stream(USERS)
    with pytest.raises(ValueError):
        layers.start_silver_stream(warehouse, USERS, users_df)
