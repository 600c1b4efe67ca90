"""Tests for repeated loads into a populated warehouse. The files and their errors are synthetic."""

from __future__ import annotations

from datetime import date, timedelta
from pathlib import Path

from showledger import cli
from showledger.model import CONTENT, PAYMENTS, SUBSCRIPTIONS, USERS, VIEWING_LOGS
from showledger.operators.history import load_changes
from showledger.plans import load_logs
from showledger.plans.bronze import build_bronze, stage_exports
from showledger.queries.dataset import Dataset
from showledger.streaming import layers
from showledger.streaming.runtime import await_streams
from tests.support import (
    DELIVERY_DATE,
    make_csv_files,
    make_landing_rows,
    sorted_rows,
    settings,
    write_dataset,
    write_files,
)

JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))
OUTCOME_COLUMNS = (
    "delivery_date",
    "status",
    "file_count",
    "held_delivery",
    "table_rows",
)


def make_users_csv(*ids: str) -> str:
    return "user_id,signup_date\n" + "".join(f"{user_id},\n" for user_id in ids)


def test_unchanged_rerun_is_noop_and_corrected_file_loads(spark, warehouse):
    files = [
        (USERS.file_name, make_users_csv("a")),
        (CONTENT.file_name, "surprise\n"),
        ("notes.txt", ""),
    ]
    build_bronze(warehouse, make_csv_files(spark, *files))
    tables = [USERS.bronze_table, *load_logs.LOG_SCHEMAS]
    files_before = [sorted(warehouse.read(table).inputFiles()) for table in tables]
    assert build_bronze(warehouse, make_csv_files(spark, *files)).outcomes.isEmpty()
    assert [
        sorted(warehouse.read(table).inputFiles()) for table in tables
    ] == files_before

    files[1] = CONTENT.file_name, "release_date\n1999\n"
    outcomes = build_bronze(warehouse, make_csv_files(spark, *files)).outcomes
    assert sorted_rows(outcomes.select("table_name", "status")) == [
        (CONTENT.bronze_table, "success")
    ]


def test_cli_reports_each_invalid_file_and_its_error(warehouse, tmp_path, capsys):
    header = "user_id,signup_date,age\n"
    part_files = {
        "sound": header,
        "broken": header + '"a\nb",,1\n\nc,,2\nd,," x "\ne,,y\n',
    }
    write_files(tmp_path / USERS.file_name, part_files)
    warehouse_args = ["--warehouse", warehouse.root, "--prefix", warehouse.prefix]
    cli.main(["bronze", "--landing", str(tmp_path), *warehouse_args])

    path = f"file:{tmp_path}/users_raw.csv/broken"
    failures = warehouse.read(load_logs.FAILURE_LOG_TABLE)
    error_details = failures.select(
        "path", "verdict", "record_number", "column_name", "bad_value"
    )
    assert sorted_rows(error_details) == [
        (path, "bad_number", 3, "age", " x "),
        *[(None, "missing", None, None, None)] * 4,
    ]
    assert path in capsys.readouterr().out


def test_cli_report_is_not_truncated(warehouse, tmp_path, capsys):
    delivery_dates = [DELIVERY_DATE + timedelta(days=n) for n in range(210)]
    landing_dir = write_files(
        tmp_path, {f"{day}/notes.txt": "" for day in delivery_dates}
    )
    cli.main(
        [
            "bronze",
            "--landing",
            landing_dir,
            "--warehouse",
            warehouse.root,
            "--prefix",
            warehouse.prefix,
        ]
    )
    assert capsys.readouterr().out.count("|missing") == 2 * 5 * len(delivery_dates)


def test_numeric_overflow_fails_only_the_affected_file(spark, warehouse, tmp_path):
    headers = {
        USERS: "age,signup_date",
        CONTENT: "release_date",
        SUBSCRIPTIONS: "subscription_id,start_date,end_date",
        PAYMENTS: "amount,payment_date",
    }
    overflow_values = "1e2147483647", "10e2147483646"
    files = [
        (e.file_name, f"{header}\n{n}\n")
        for e, header in headers.items()
        for n in overflow_values
    ]
    files.append((VIEWING_LOGS.file_name, "log_id,date\n0e2147483647,\n"))
    dataset = Dataset(
        spark, write_dataset(tmp_path, {"landing_files": make_landing_rows(files)})
    )

    failures = build_bronze(warehouse, dataset.csv_files()).failures
    await_streams(layers.ingest_files(warehouse, dataset.landing_stream()))
    for invalid_files in (failures, warehouse.read(layers.QUARANTINED_FILES_TABLE)):
        assert sorted_rows(invalid_files.select("verdict")) == [("bad_number",)] * 8
    for table in (VIEWING_LOGS.bronze_table, layers.staging_table(VIEWING_LOGS)):
        assert sorted_rows(warehouse.read(table).select("log_id")) == [(0,)]


def test_output_file_count_does_not_grow_with_task_count(spark, warehouse):
    files = [
        (USERS.file_name, make_users_csv(*"abcdefgh" * 20), day)
        for day in (JANUARY, FEBRUARY)
    ]
    many_tasks_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, many_tasks_conf):
        staged = stage_exports(warehouse, make_csv_files(spark, *files), [USERS])
    assert (
        len(
            list(
                Path(staged.snapshot.location.removeprefix("file:")).rglob("*.parquet")
            )
        )
        <= 6
    )
