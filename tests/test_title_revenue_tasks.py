"""Test shuffle volume and skew handling of title revenue allocation on synthetic accounts."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from showledger.model import PAYMENTS, VIEWING_LOGS
from showledger.operators.billing import title_revenue
from showledger.toolkit.checkpoints import checkpointed
from tests.support import (
    LARGE_TABLE_CONF,
    assert_same_rows,
    make_df,
    sorted_rows,
    settings,
)
from tests.workload import recorded_tasks

MONTH, VIEWS = date(2025, 1, 1), 20_000
NO_COALESCE_CONF = LARGE_TABLE_CONF | {
    "spark.sql.adaptive.coalescePartitions.enabled": "false"
}


def make_payments_and_subscriptions(spark, user_ids):
    """Return payments and subscriptions DataFrames with one 12.00 payment per user."""
    payment_rows = [
        (n, n, Decimal("12.00"), MONTH, "success", None, None)
        for n in range(len(user_ids))
    ]
    subscriptions_df = make_df(
        spark, "subscription_id long, user_id string", enumerate(user_ids)
    )
    return make_df(spark, PAYMENTS.schema, payment_rows), subscriptions_df


def make_views_of_100_titles(spark, user_id_expr: str):
    return checkpointed(
        spark.range(VIEWS, numPartitions=4).selectExpr(
            "id AS log_id",
            f"string({user_id_expr}) AS user_id",
            "string(id % 100) AS content_id",
            "5 AS watch_time_m",
            f"DATE '{MONTH}' AS date",
        )
    )


def test_views_are_shuffled_once(spark, tmp_path):
    billing_dfs = make_payments_and_subscriptions(spark, [str(n) for n in range(200)])
    views_df = make_views_of_100_titles(spark, "id div 100")
    with settings(spark, LARGE_TABLE_CONF), recorded_tasks(spark, tmp_path) as tasks:
        revenue_rows = sorted_rows(title_revenue(*billing_dfs, views_df))
    assert sum(task.rows_sent for task in tasks) < 1.2 * VIEWS
    assert_same_rows(
        revenue_rows, [(MONTH, str(title), 24.0, 200) for title in range(100)]
    )


def test_skewed_user_views_are_distributed_across_tasks(spark, tmp_path):
    billing_dfs = make_payments_and_subscriptions(spark, [str(n) for n in range(100)])
    views_df = make_views_of_100_titles(spark, "least(id div 100, 99)")
    with settings(spark, NO_COALESCE_CONF), recorded_tasks(spark, tmp_path) as tasks:
        revenue_rows = sorted_rows(title_revenue(*billing_dfs, views_df))
    assert max(task.rows_received for task in tasks) < VIEWS / 5
    assert_same_rows(
        revenue_rows, [(MONTH, str(title), 12.0, 100) for title in range(100)]
    )


def test_payments_are_deduplicated_once(spark, tmp_path):
    (base_payment_df, subscriptions_df), num_payments = (
        make_payments_and_subscriptions(spark, ["a"]),
        10_000,
    )
    payment_ids_df = spark.range(2 * num_payments, numPartitions=4).selectExpr(
        "id div 2 AS payment_id"
    )
    payments_df = checkpointed(
        payment_ids_df.crossJoin(base_payment_df.drop("payment_id"))
    )
    empty_views_df = make_df(spark, VIEWING_LOGS.schema, [])
    with settings(spark, NO_COALESCE_CONF), recorded_tasks(spark, tmp_path) as tasks:
        revenue_rows = sorted_rows(
            title_revenue(payments_df, subscriptions_df, empty_views_df)
        )
    # One shuffle deduplicates, and another distributes the hot subscription's payments across tasks.
    assert sum(task.rows_sent for task in tasks) < 2.2 * num_payments
    assert max(task.rows_received for task in tasks) < num_payments / 2
    assert revenue_rows == [(MONTH, None, 12.0 * num_payments, 1)]


@pytest.mark.parametrize(
    "planning", [{}, LARGE_TABLE_CONF], ids=["usual viewer", "heavy viewer"]
)
def test_handles_nulls_duplicate_rows_and_repeated_ids(spark, planning):
    views = [
        *[(1, "a", "x", None, 10, MONTH, None)] * 5,
        (1, "a", "x", "", 10, MONTH, None),
        (1, "a", "x", None, 10, MONTH, "y"),
        (1, "a", "", None, 10, MONTH, None),
        (2, "a", "y", None, None, MONTH, None),
        (3, "b", None, None, 10, MONTH, None),
        (4, "b", "x", None, 10, None, None),
        (5, None, "x", None, 10, MONTH, None),
        (6, "a", "x", None, 10, date(2025, 2, 1), None),
        (7, "unpaid", "x", None, 10, MONTH, None),
    ]
    billing_dfs = make_payments_and_subscriptions(spark, ["a", "b", None])
    views_df = make_df(spark, VIEWING_LOGS.schema, views)
    with settings(spark, planning):
        assert_same_rows(
            title_revenue(*billing_dfs, views_df),
            [(MONTH, "x", 9.0, 1), (MONTH, "", 3.0, 1), (MONTH, None, 12.0, 1)],
        )
        assert sorted_rows(title_revenue(*billing_dfs, views_df.limit(0))) == [
            (MONTH, None, 24.0, 2)
        ]
        assert (
            sorted_rows(
                title_revenue(*make_payments_and_subscriptions(spark, []), views_df)
            )
            == []
        )
