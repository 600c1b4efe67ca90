"""Tests for account erasure, using a small synthetic warehouse."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from showledger.model import (
    CONTENT,
    ENTITIES,
    PAYMENTS,
    SUBSCRIPTIONS,
    USERS,
    VIEWING_LOGS,
)
from showledger.plans.audit import REJECTED_ROWS_TABLE
from showledger.plans.erasure import erase_accounts
from showledger.plans.gold import REVENUE_MART
from showledger.plans.silver import build_silver
from tests.support import make_df, reopen_warehouse, sorted_rows

REFUND = Decimal("-1.00")
BRONZE_ROWS = {
    USERS: [("leaver", None, "US", 3, None), ("stayer", None, "US", 3, None)],
    CONTENT: [("c", None, "Drama", None, 0)],
    SUBSCRIPTIONS: [
        (n, user_id, *[None] * 4)
        for n, user_id in [(1, "leaver"), (1, "stayer"), (2, "stayer")]
    ],
    PAYMENTS: [(n, n or None, REFUND, None, None, None, "leaver") for n in (0, 1, 2)],
    VIEWING_LOGS: [
        (n, user_id, "c", None, -1, None, None)
        for n, user_id in enumerate(["leaver", None])
    ],
}


def test_erasure_removes_all_account_data_and_preserves_other_rows(spark, warehouse):
    bronze = {
        e: warehouse.create(e.bronze_table, make_df(spark, e.schema, BRONZE_ROWS[e]))
        for e in BRONZE_ROWS
    }
    build_silver(warehouse, bronze)
    retained_filter = (
        "row_data NOT LIKE '%leaver%' AND row_data NOT LIKE '%payment_id\":1,%'"
    )
    audit_rows = sorted_rows(
        warehouse.read(REJECTED_ROWS_TABLE).filter(retained_filter)
    )
    accounts = make_df(spark, "user_id string", [("leaver",), ("leaver",), (None,)])

    def assert_erased() -> None:
        for layer in ("bronze", "silver"):
            assert [warehouse.read(f"{layer}.{e.name}").count() for e in ENTITIES] == [
                1,
                1,
                2,
                2,
                1,
            ]
        payers = warehouse.read(PAYMENTS.bronze_table).select("payment_id", "user_id")
        assert sorted_rows(payers) == [(0, None), (2, None)]
        assert sorted_rows(warehouse.read(REVENUE_MART.table)) == [(None, REFUND, 1)]
        assert (
            sorted_rows(warehouse.read(REJECTED_ROWS_TABLE)) == audit_rows
            and len(audit_rows) == 5
        )

    assert erase_accounts(warehouse, accounts) == []
    assert_erased()
    for file in Path(warehouse.root.removeprefix("file:")).rglob("*.parquet"):
        assert "leaver" not in str(pq.ParquetFile(file).read().to_pylist())

    # A different process deletes only files it wrote and returns the locations it skipped.
    replaced_location = warehouse.location(USERS.bronze_table)
    assert replaced_location in erase_accounts(reopen_warehouse(warehouse), accounts)
    assert Path(replaced_location.removeprefix("file:")).exists()
    assert_erased()
