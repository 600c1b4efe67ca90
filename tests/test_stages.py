"""Test the batch pipeline from CSV files to marts on synthetic data small enough to check by hand."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from showledger import cli
from showledger.model import (
    CONTENT,
    ENTITIES,
    PAYMENTS,
    SUBSCRIPTIONS,
    TEXT,
    USERS,
    VIEWING_LOGS,
)
from showledger.operators.cleaning import COMPACT
from showledger.operators.rules import extract_rejected_row_id
from showledger.plans import gold, stages
from showledger.plans.audit import REJECTED_ROWS_TABLE
from showledger.plans.bronze import build_bronze, read_bronze
from showledger.plans.load_logs import LOAD_LOG_TABLE
from showledger.plans.silver import build_silver, read_silver, refresh_silver
from showledger.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    make_csv_files,
    make_df,
    reopen_warehouse,
    sorted_rows,
)

RAW_FILES = {
    "users_raw.csv": """\
user_id,signup_date,country,age,device_type
u1,2024-01-01,IN,17,mobile
u1,2024-01-01,IN,17,mobile
u2,2024-01-02,US,50,tv
u2,2024-01-02,US,51,tv
u3,,,3,web
u4,2024-01-04,US,151,tv
u5,2024-01-05,IN,,web
u6,2024-01-07,IN,25,web
,2024-01-06,IN,30,web
""",
    "content_raw.csv": """\
content_id,content_type,genre,release_date,duration_min
c1,movie,Drama,2019,120
c2,series,Comedy,,0
,movie,Drama,2020,-5
""",
    "subscriptions_raw.csv": """\
,user_id,plan,start_date,end_date,status
1,u1,basic,2024-01-01,,active
2,u2,premium,2024-01-02,2024-03-01,cancelled
3,u4,basic,2024-01-04,,active
4,,basic,2024-01-05,,active
5,u6,basic,2024-01-07,,active
,u9,basic,2024-01-08,,active
""",
    "payments_raw.csv": """\
payment_id,subscription_id,amount,payment_date,payment_status,payment_method
1,1,10.00,2024-01-15,success,card
2,1,10.00,2024-02-15,failed,card
3,2,20.00,2024-01-31,success,card
4,2,-5.00,2024-01-20,refunded,card
5,3,7.00,2024-01-10,success,card
6,99,3.00,2024-01-11,success,card
7,1,1.00,,success,card
,1,-2.00,2024-01-12,success,card
""",
    "viewing_logs_raw.csv": """\
log_id,user_id,content_id,genre,watch_time_m,date,completion_flag
1,u1,c1,Action,30,2024-01-03,Yes
2,u1,c2,Comedy,20,2024-03-04,no
3,u2,c1,Drama,-10,2024-01-05,true
4,u3,c9,Drama,15,2024-01-06,
5,u4,c1,Drama,5,2024-01-07," y"
,u1,c1,Drama,-1,2024-01-08,Y
""",
}
JANUARY = datetime(2024, 1, 1)
FEBRUARY = datetime(2024, 2, 1)
EXPECTED_MART_ROWS = {
    gold.USER_MART: [
        ("IN", "under_18", 1),
        ("IN", "18_25", 1),
        ("US", "36_50", 1),
        ("US", "50_plus", 1),
        (None, "under_18", 1),
    ],
    gold.CONTENT_MART: [("Drama", 3, 25), ("Comedy", 1, 20)],
    gold.REVENUE_MART: [
        (JANUARY, Decimal("32.00"), 3),
        (FEBRUARY, Decimal("10.00"), 1),
        (None, Decimal("1.00"), 1),
    ],
    gold.DASHBOARD_MART: [
        (JANUARY, "IN", "under_18", 1, 1, Decimal("20.00"), 50),
        (FEBRUARY, "IN", "under_18", 1, 1, Decimal("20.00"), 50),
        (None, "IN", "under_18", 1, 1, Decimal("2.00"), 50),
        (JANUARY, "US", "36_50", 1, 1, Decimal("15.00"), -20),
        (JANUARY, "US", "50_plus", 1, 1, Decimal("15.00"), -20),
        (None, "IN", "18_25", 1, 1, Decimal("0.00"), 0),
        (None, None, "under_18", 1, 0, Decimal("0.00"), 15),
    ],
}
CONTROL_TOTALS = [(Decimal("46.00"), Decimal("43.00"), 4, 5, 5, 2, 3, 7)]


@pytest.fixture(scope="module")
def bronze(spark):
    warehouse = Warehouse.scratch(spark)
    build_bronze(warehouse, make_csv_files(spark, *RAW_FILES.items()))
    return read_bronze(warehouse)


def assert_marts(warehouse: Warehouse) -> None:
    for mart, expected_rows in EXPECTED_MART_ROWS.items():
        assert_same_rows(warehouse.read(mart.table), expected_rows)


def test_cli_builds_marts_from_landing_directory(warehouse, tmp_path, capsys):
    for file_name, csv_text in RAW_FILES.items():
        (tmp_path / file_name).write_text(csv_text)
    warehouse_args = ["--warehouse", warehouse.root, "--prefix", warehouse.prefix]
    cli.main(["ALL", "--landing", str(tmp_path), *warehouse_args])
    assert_marts(warehouse)
    assert "|46.00         |43.00       |" in capsys.readouterr().out
    rejected_df = warehouse.read(REJECTED_ROWS_TABLE).select(
        "rule_name", extract_rejected_row_id()
    )
    assert sorted_rows(rejected_df) == [
        ("age_range_check", "u3"),
        ("amount_check", "4"),
        ("duration_check", "c2"),
        ("fk_user_check", "3"),
        ("fk_user_check", "4"),
        ("watch_time_check", "3"),
    ]


def test_cli_supports_refresh_and_custom_date_format(warehouse, tmp_path):
    (tmp_path / USERS.file_name).write_text(
        "user_id,signup_date,age\nu1,17/03/2024,30\nu2,,200\n"
    )
    warehouse_args = ["--warehouse", warehouse.root, "--prefix", warehouse.prefix]
    cli.main(
        [
            "bronze",
            "--landing",
            str(tmp_path),
            "--date-format",
            "dd/MM/yyyy",
            *warehouse_args,
        ]
    )
    cli.main(["silver", "--refresh", *warehouse_args])
    assert sorted_rows(read_silver(warehouse)[USERS]) == [
        ("u1", date(2024, 3, 17), None, 30, None)
    ]
    assert sorted_rows(
        warehouse.read(REJECTED_ROWS_TABLE).select(extract_rejected_row_id())
    ) == [("u2",)]


@pytest.mark.parametrize("command", ["platinum", "", "bronze"])
def test_rejects_unknown_stages_and_bronze_without_files(warehouse, command):
    with pytest.raises(ValueError):
        stages.run_stages(warehouse, command)
    with pytest.raises(SystemExit, match="2"):
        cli.main([command, "--warehouse", warehouse.root])


def test_run_stops_at_failed_stage_and_resumes_from_storage(
    spark, warehouse, monkeypatch
):
    def raise_disk_full(*args):
        raise OSError("disk full")

    with monkeypatch.context() as patch:
        patch.setattr("showledger.plans.silver.publish_rejected_rows", raise_disk_full)
        with pytest.raises(stages.StageError, match="silver"):
            stages.run_stages(
                warehouse, "all", make_csv_files(spark, *RAW_FILES.items())
            )
    assert not any(warehouse.exists(mart.table) for mart in gold.MARTS)

    reopened = reopen_warehouse(warehouse)
    stages.run_stages(reopened, "Silver")
    assert sorted_rows(stages.run_stages(reopened, "gold")["gold"]) == CONTROL_TOTALS
    assert sorted_rows(reopened.read(gold.CONTROL_TOTALS_TABLE)) == CONTROL_TOTALS
    assert (
        reopened.read(LOAD_LOG_TABLE).count(),
        reopened.read(REJECTED_ROWS_TABLE).count(),
    ) == (5, 6)


def test_bronze_rerun_replaces_only_successfully_loaded_tables(spark, warehouse):
    build_bronze(warehouse, make_csv_files(spark, *RAW_FILES.items()), run_time=JANUARY)
    delivery_date = date(2025, 2, 1)
    files = make_csv_files(
        spark,
        (USERS.file_name, RAW_FILES[USERS.file_name], delivery_date),
        (CONTENT.file_name, "release_date\n", delivery_date),
        (PAYMENTS.file_name, "payment_date\n2025-01-01\n", delivery_date),
        (PAYMENTS.file_name, "payment_date,amount\n,lots\n", delivery_date),
    )
    report_df = build_bronze(warehouse, files, run_time=FEBRUARY).outcomes
    assert sorted_rows(report_df.drop("delivery_date", "held_delivery")) == [
        ("bronze.content", "success", 1, 0, 0),
        ("bronze.payments", "failed", 2, None, 8),
        ("bronze.subscriptions", "missing", 0, None, 6),
        ("bronze.users", "success", 1, 9, 9),
        ("bronze.viewing_logs", "missing", 0, None, 6),
    ]
    assert [df.count() for df in read_bronze(warehouse).values()] == [9, 0, 6, 8, 6]
    load_log_df = warehouse.read(LOAD_LOG_TABLE)
    assert sorted_rows(load_log_df.groupBy("load_timestamp").count()) == [
        (JANUARY, 5),
        (FEBRUARY, 2),
    ]
    assert (
        load_log_df.filter("table_name = 'bronze.users'")
        .select("checksum")
        .distinct()
        .count()
        == 1
    )


def test_adds_user_id_to_legacy_payments_table(spark, warehouse):
    legacy_df = make_df(spark, PAYMENTS.schema, [(1, *[None] * 6)]).drop("user_id")
    warehouse.create(PAYMENTS.bronze_table, legacy_df)
    build_bronze(warehouse, make_csv_files(spark), [PAYMENTS])
    assert warehouse.read(PAYMENTS.bronze_table).schema == PAYMENTS.schema
    assert warehouse.read(PAYMENTS.bronze_table).count() == 1


def test_all_layouts_produce_same_marts_and_append_audit_rows(warehouse, bronze):
    compact_tables = build_silver(warehouse, bronze, COMPACT, run_time=JANUARY).tables
    assert "release_year" in compact_tables[CONTENT].columns
    assert compact_tables[VIEWING_LOGS].columns[-2:] == ["date", "completed"]
    assert sorted_rows(gold.build_gold(warehouse)) == CONTROL_TOTALS

    refresh_silver(warehouse, bronze, run_time=FEBRUARY)
    assert read_silver(warehouse)[PAYMENTS].columns[-2:] == [
        "payment_date",
        "payment_method",
    ]
    gold.build_gold(warehouse)
    assert_marts(warehouse)
    rejected_counts_df = (
        warehouse.read(REJECTED_ROWS_TABLE).groupBy("rejected_at").count()
    )
    assert sorted_rows(rejected_counts_df) == [(JANUARY, 6), (FEBRUARY, 11)]


def test_refresh_casts_strings_and_leaves_tables_unchanged_on_cast_failure(
    warehouse, bronze
):
    string_tables = {
        e: bronze[e].select(*(F.col(c).cast("string") for c in e.columns))
        for e in bronze
    }
    refresh_silver(warehouse, string_tables)
    gold.build_gold(warehouse)
    assert_marts(warehouse)

    tables = [REJECTED_ROWS_TABLE, *(entity.silver_table for entity in ENTITIES)]
    rows_before = [sorted_rows(warehouse.read(table)) for table in tables]
    corrupted_tables = {
        USERS: string_tables[USERS].replace("25", "abc"),
        PAYMENTS: string_tables[PAYMENTS].limit(0),
    }
    with pytest.raises(PySparkException, match="bronze.users.age .* abc"):
        refresh_silver(warehouse, string_tables | corrupted_tables)
    for handle in (warehouse, reopen_warehouse(warehouse)):
        assert [sorted_rows(handle.read(table)) for table in tables] == rows_before


def test_refresh_preserves_existing_table_schema(warehouse, bronze):
    payments = {PAYMENTS: bronze[PAYMENTS]}
    refresh_silver(warehouse, payments)
    warehouse.add_column_if_missing(PAYMENTS.silver_table, "remark", TEXT)
    schema = warehouse.read(PAYMENTS.silver_table).schema
    refresh_silver(warehouse, payments)
    assert warehouse.read(PAYMENTS.silver_table).schema == schema


def test_refresh_replaces_payment_status_with_method_and_preserves_added_column(
    warehouse, bronze
):
    build_silver(warehouse, {PAYMENTS: bronze[PAYMENTS]})
    warehouse.add_column_if_missing(PAYMENTS.silver_table, "remark", TEXT)
    refresh_silver(warehouse, {PAYMENTS: bronze[PAYMENTS].filter("payment_id = 7")})
    stored_df = warehouse.read(PAYMENTS.silver_table)
    assert stored_df.columns[-3:] == ["payment_date", "payment_method", "remark"]
    assert sorted_rows(stored_df) == [(7, 1, Decimal("1.00"), None, "card", None)]


def test_single_table_refresh_checks_foreign_keys_against_stored_users(
    warehouse, bronze
):
    build_silver(warehouse, {USERS: bronze[USERS]})
    run = refresh_silver(warehouse, {SUBSCRIPTIONS: bronze[SUBSCRIPTIONS]})
    assert sorted_rows(run.summary()) == [
        ("silver.subscriptions", "fk_user_check", 5, 5, 3)
    ]
