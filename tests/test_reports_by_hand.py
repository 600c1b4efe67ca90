"""Test reports on small synthetic inputs against results calculated by hand from their definitions."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from showledger.model import SUBSCRIPTIONS
from showledger.operators import history, marts, subscribers, survival, viewing
from tests.support import assert_same_rows, make_df, sorted_rows, settings

SUBSCRIPTION_PERIODS_SCHEMA = (
    "subscription_id long, user_id string, plan string, start_date date, end_date date"
)
JANUARY, FEBRUARY, MARCH, APRIL = (date(2025, month, 1) for month in range(1, 5))


def day(month: int, day_of_month: int) -> date:
    return date(2025, month, day_of_month)


@pytest.fixture
def users(spark):
    signups = [
        ("a", day(1, 31)),
        ("a", MARCH),
        ("b", JANUARY),
        ("c", FEBRUARY),
        ("d", None),
    ]
    return make_df(spark, "user_id string, signup_date date", signups)


def test_monthly_churn(spark):
    periods = [
        *[(1, "a", "basic", day(1, 10), day(2, 5))] * 2,
        (2, "b", "basic", day(1, 20), None),
        (3, "c", "basic", day(2, 1), day(2, 28)),
        (4, "d", "basic", day(2, 9), day(2, 8)),
        (5, "e", None, day(1, 1), day(4, 1)),
    ]
    assert_same_rows(
        subscribers.monthly_churn(make_df(spark, SUBSCRIPTION_PERIODS_SCHEMA, periods)),
        [
            ("basic", JANUARY, 0, 2, 0, 2, None),
            ("basic", FEBRUARY, 2, 1, 2, 1, 0.5),
            (None, JANUARY, 0, 1, 0, 1, None),
            (None, APRIL, 1, 0, 1, 0, 1.0),
        ],
    )


def test_plan_changes(spark):
    periods = [
        (1, "a", "basic", JANUARY, day(1, 31)),
        (1, "a", "mobile", JANUARY, day(1, 2)),
        (2, "a", "premium", day(2, 10), None),
        (3, "a", "premium", MARCH, None),
        (4, "b", "basic", JANUARY, day(2, 5)),
        (5, "b", "premium", FEBRUARY, None),
        (6, "c", "basic", JANUARY, None),
    ]
    assert_same_rows(
        subscribers.plan_changes(make_df(spark, SUBSCRIPTION_PERIODS_SCHEMA, periods)),
        [("basic", "premium", 2, 2, (10 - 4) / 2), ("premium", "premium", 1, 1, None)],
    )


def test_survival_by_plan(spark):
    periods = [
        (1, "a", "basic", day(1, 1), day(1, 4)),
        (2, "a", None, day(1, 1), day(1, 2)),
        (3, "a", "aaa", day(1, 5), day(1, 10)),
        (4, "a", "basic", day(1, 12), None),
        (5, "b", "basic", day(1, 22), MARCH),
        (6, "c", "basic", day(1, 1), day(1, 20)),
        (7, "d", None, day(1, 3), day(1, 3)),
        (8, "e", "basic", FEBRUARY, None),
    ]
    assert_same_rows(
        survival.survival_by_plan(
            make_df(spark, SUBSCRIPTION_PERIODS_SCHEMA, periods), cutoff=day(1, 31)
        ),
        [
            ("basic", 10, 4, 1, 1, 3 / 4),
            ("basic", 20, 2, 1, 1, 3 / 8),
            (None, 1, 1, 1, 0, 0.0),
        ],
    )


def test_cohort_retention(spark, users):
    views = [
        ("a", JANUARY),
        ("a", day(1, 2)),
        ("a", MARCH),
        ("b", MARCH),
        ("c", JANUARY),
        ("d", MARCH),
    ]
    assert_same_rows(
        subscribers.cohort_retention(
            users, make_df(spark, "user_id string, date date", views)
        ),
        [(JANUARY, 0, 2, 1, 0.5), (JANUARY, 2, 2, 2, 1.0)],
    )


def test_cohort_revenue(spark, users):
    subscriptions_df = make_df(
        spark, "subscription_id long, user_id string", [(1, "a"), (1, "c"), (2, "c")]
    )
    payment_rows = [
        (1, JANUARY, 5),
        (1, JANUARY, 5),
        (1, MARCH, -2),
        (2, JANUARY, 9),
        (3, MARCH, 9),
    ]
    payments_df = make_df(
        spark,
        "subscription_id long, payment_date date, amount decimal(18,2)",
        payment_rows,
    )
    assert_same_rows(
        subscribers.cohort_revenue(users, subscriptions_df, payments_df),
        [
            (JANUARY, 0, Decimal("10.00"), Decimal("10.00"), 2, 5.0),
            (JANUARY, 2, Decimal("-2.00"), Decimal("8.00"), 2, 4.0),
        ],
    )


def test_rolling_active_viewers(spark):
    views = [("a", day(1, 1)), ("a", day(1, 1)), ("b", day(1, 7)), ("b", day(1, 8))]
    views += [("c", day(1, 28)), ("b", day(1, 29)), (None, day(1, 30))]
    assert_same_rows(
        viewing.rolling_active_viewers(
            make_df(spark, "user_id string, date date", views)
        ),
        [
            (day(1, 1), 1, 1, 1),
            (day(1, 7), 1, 2, 2),
            (day(1, 8), 1, 1, 2),
            (day(1, 28), 1, 1, 3),
            (day(1, 29), 1, 2, 2),
        ],
    )


def test_version_history_and_snapshot_changes(spark):
    snapshots = {
        JANUARY: {1: "basic", 2: "basic"},
        FEBRUARY: {1: "basic", 2: "premium", None: "basic"},
    }
    snapshots |= {MARCH: {}, APRIL: {1: "basic"}}
    rows = [
        (n, None, plan, None, None, None, dt)
        for dt in snapshots
        for n, plan in snapshots[dt].items()
    ]
    snapshots_df = make_df(
        spark, f"{SUBSCRIPTIONS.schema.toDDL()}, delivery_date date", rows * 2
    )
    versions_df = history.version_history(SUBSCRIPTIONS, snapshots_df, list(snapshots))
    assert_same_rows(
        versions_df.select("subscription_id", "plan", "valid_from", "valid_to"),
        [
            (1, "basic", JANUARY, MARCH),
            (1, "basic", APRIL, None),
            (2, "basic", JANUARY, FEBRUARY),
            (2, "premium", FEBRUARY, MARCH),
        ],
    )
    changes_df = history.snapshot_changes(
        {SUBSCRIPTIONS: snapshots_df}, {SUBSCRIPTIONS: list(snapshots)}
    )
    assert_same_rows(
        changes_df.select("delivery_date", "added", "removed", "changed", "unchanged"),
        [
            (JANUARY, 2, 0, 0, 0),
            (FEBRUARY, 0, 0, 1, 1),
            (MARCH, 0, 2, 0, 0),
            (APRIL, 1, 0, 0, 0),
        ],
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_dashboard_watch_time_never_silently_overflows_int64(spark, ansi):
    df = spark.range(10_000).selectExpr(
        "'u' AS user_id",
        "'US' AS country",
        "30 AS age",
        "1L AS subscription_id",
        "1.00 AS amount",
        "DATE '2025-01-01' AS payment_date",
        "2000000000 AS watch_time_m",
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        wide_totals_df = marts.dashboard_metrics(*[df] * 4, wide_totals=True)
        assert sorted_rows(wide_totals_df.select("total_watch_time")) == [
            (2_000_000_000 * 10_000**4,)
        ]
        with pytest.raises(PySparkException, match="total_watch_time"):
            marts.dashboard_metrics(*[df] * 4).collect()
