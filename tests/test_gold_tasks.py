"""Tests for the gold stage's shuffle volume per payment."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from showledger.model import ENTITIES, PAYMENTS, SUBSCRIPTIONS, USERS
from showledger.plans.gold import DASHBOARD_MART, REVENUE_MART, build_gold
from showledger.plans.silver import build_silver
from tests.support import make_df, sorted_rows
from tests.workload import recorded_tasks


def test_payments_are_joined_to_subscription_owners_once(
    spark, warehouse, large_tables, tmp_path
):
    # Synthetic data: 20 users who each pay 1.00 in 100 different months.
    users = range(20)
    months = [date(1925 + n, 1, 1) for n in range(100)]
    rows = {
        USERS: [(f"u{n}", None, "US", 30, None) for n in users],
        SUBSCRIPTIONS: [(n, f"u{n}", *[None] * 4) for n in users],
        PAYMENTS: [
            (n, n, Decimal("1.00"), month, *[None] * 3)
            for n in users
            for month in months
        ],
    }
    build_silver(
        warehouse, {e: make_df(spark, e.schema, rows.get(e, [])) for e in ENTITIES}
    )

    with recorded_tasks(spark, tmp_path) as tasks:
        build_gold(warehouse)

    assert sum(task.rows_sent for task in tasks) < 5 * len(rows[PAYMENTS])
    for mart in (REVENUE_MART, DASHBOARD_MART):
        totals = warehouse.read(mart.table).select("total_revenue", "paying_users")
        assert sorted_rows(totals) == [(Decimal("20.00"), 20)] * len(months)
