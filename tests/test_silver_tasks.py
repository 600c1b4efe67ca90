"""Test the silver stage's scan volume and audit output on synthetic data."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from showledger.functions.dates import audit_timestamp
from showledger.model import (
    CONTENT,
    ENTITIES,
    PAYMENTS,
    SUBSCRIPTIONS,
    USERS,
    VIEWING_LOGS,
)
from showledger.operators import rules
from showledger.operators.cleaning import COMPACT, STANDARD, clean
from showledger.plans.audit import REJECTED_ROWS_TABLE, RUN_COLUMN
from showledger.plans.silver import build_silver, read_silver
from showledger.toolkit.checkpoints import checkpointed
from tests.support import assert_same_table, make_df, reopen_warehouse
from tests.workload import recorded_tasks

EDGE_CASE_ROWS = {
    USERS: [
        (user, None, None, age, None)
        for user in ("a", "a", None)
        for age in (3, 30, None)
    ],
    CONTENT: [("c", None, None, None, minutes) for minutes in (90, None)],
    SUBSCRIPTIONS: [(1, user, *[None] * 4) for user in ("a", "b", "b", None)],
    PAYMENTS: [(n, None, Decimal("-1.00"), *[None] * 4) for n in (1, 1, None)],
    VIEWING_LOGS: [
        (1, None, "", None, minutes, None, "y") for minutes in (-1, -1, 0, None)
    ],
}


def test_silver_build_rescans_only_flagged_rows_and_avoids_sorting(
    spark, warehouse, tmp_path
):
    watch_time_expr = "if(id % 100 = 0, -1, 5) AS watch_time_m"
    views_df = spark.range(10_000).selectExpr(
        "id AS log_id", watch_time_expr, "'y' AS completion_flag"
    )
    bronze = {VIEWING_LOGS: checkpointed(views_df)}

    with recorded_tasks(spark, tmp_path) as tasks:
        run = build_silver(warehouse, bronze)

    assert sum(task.rows_scanned for task in tasks) == 10_000 + 100
    assert not any(task.peak_memory for task in tasks)
    assert (run.tables[VIEWING_LOGS].count(), run.rejected_rows.count()) == (
        10_000,
        100,
    )


@pytest.mark.parametrize(
    ("rows", "layout", "flagged"),
    [(EDGE_CASE_ROWS, STANDARD, 8), (EDGE_CASE_ROWS, COMPACT, 8), ({}, STANDARD, 0)],
)
def test_nulls_duplicates_and_empty_tables_are_stored_and_audited(
    spark, warehouse, rows, layout, flagged
):
    bronze = {e: make_df(spark, e.schema, rows.get(e, [])) for e in ENTITIES}
    now = datetime.now()
    cleaned = {entity: clean(entity, bronze[entity], layout) for entity in ENTITIES}
    expected_audit = rules.audit(cleaned, cleaned, audit_timestamp(now)).toArrow()

    build_silver(warehouse, bronze, layout, now)

    for entity, stored_df in read_silver(reopen_warehouse(warehouse)).items():
        assert_same_table(stored_df, cleaned[entity].toArrow())
    assert_same_table(
        warehouse.read(REJECTED_ROWS_TABLE).drop(RUN_COLUMN), expected_audit
    )
    assert len(expected_audit) == flagged
