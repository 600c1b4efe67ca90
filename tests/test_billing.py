"""Tests for the billing operators, using synthetic payments."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from showledger.model import PAYMENTS
from showledger.operators import billing
from tests.support import assert_same_rows, make_df, sorted_rows

PRICE = Decimal("7.99")
JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))


def make_payments(spark, *rows: tuple[int, int, date, str]):
    """Build fixed-price payments from (payment ID, subscription ID, date, status) tuples."""
    full_rows = [
        (id_, subscription_id, PRICE, *rest, None, None)
        for id_, subscription_id, *rest in rows
    ]
    return make_df(spark, PAYMENTS.schema, full_rows)


def make_subscription_owners(spark, *rows: tuple[int, str]):
    return make_df(spark, "subscription_id long, user_id string", rows)


def test_double_charges_count_only_distinct_successful_payments(spark):
    payment_date = date(2025, 3, 1)
    payments = make_payments(
        spark,
        *[
            (1, 1, payment_date, "success"),
            (2, 1, payment_date, "SUCCESS"),
            (3, 1, payment_date, "success"),
        ],
        *[(4, 2, payment_date, "success"), (4, 2, payment_date, "success")],
        *[(5, 3, payment_date, "failed"), (6, 3, payment_date, "success")],
    )
    assert sorted_rows(billing.find_double_charges(payments)) == [
        (1, payment_date, PRICE, 3, 2 * PRICE)
    ]


def test_payment_recovery_includes_last_day_of_grace_period(spark):
    failure_date = date(2025, 3, 1)
    payments = make_payments(
        spark,
        *[(n, n, failure_date, "failed") for n in (1, 2, 3)],
        (4, 1, date(2025, 4, 15), "success"),
        (5, 2, date(2025, 4, 16), "success"),
        (6, 3, date(2025, 2, 28), "success"),
    )
    assert sorted_rows(billing.failed_payment_recovery(payments)) == [
        (failure_date, 3, 1, 45.0)
    ]


def test_failed_payments_count_once_even_with_null_subscription_or_date(spark):
    payments = make_payments(
        spark,
        *[(1, 1, MARCH, "failed")] * 2,
        *[(2, None, MARCH, "failed"), (3, None, MARCH, "success")],
        *[(4, 2, None, "failed"), (5, 2, MARCH, "success")],
    )
    assert_same_rows(
        billing.failed_payment_recovery(payments),
        [(MARCH, 2, 0, None), (None, 1, 0, None)],
    )


def test_revenue_movements_ignore_duplicates_and_end_at_last_payment_month(spark):
    payments = make_payments(
        spark,
        *[(1, 1, JANUARY, "success"), *[(2, 1, FEBRUARY, "success")] * 2],
        *[(3, 1, MARCH, "success"), (4, 1, MARCH, "success")],
        *[
            (5, 2, JANUARY, "success"),
            (6, 2, FEBRUARY, "failed"),
            (7, 2, MARCH, "success"),
        ],
    )
    assert_same_rows(
        billing.revenue_movements(
            payments, make_subscription_owners(spark, (1, "a"), (2, "b"))
        ),
        [
            (JANUARY, "new", 2, 2 * PRICE),
            (FEBRUARY, "paid_same", 1, 0 * PRICE),
            (FEBRUARY, "lapsed", 1, -PRICE),
            (MARCH, "paid_more", 1, PRICE),
            (MARCH, "returned", 1, PRICE),
        ],
    )


def test_title_revenue_is_allocated_by_monthly_watch_time(spark):
    payments = make_payments(
        spark, *[(1, 1, JANUARY, "success")] * 2, (2, 2, JANUARY, "success")
    )
    views = [
        *[("a", "x", JANUARY, 30)] * 2,
        ("a", "y", JANUARY, 10),
        ("a", "z", JANUARY, -5),
    ]
    views += [("b", "x", FEBRUARY, 10), ("c", "x", JANUARY, 10)]
    logs = make_df(
        spark, "user_id string, content_id string, date date, watch_time_m int", views
    )
    assert_same_rows(
        billing.title_revenue(
            payments,
            make_subscription_owners(spark, (1, "a"), (1, "c"), (2, "b")),
            logs,
        ),
        [
            (JANUARY, "x", 7.99 * 3 / 4, 1),
            (JANUARY, "y", 7.99 / 4, 1),
            (JANUARY, None, 7.99, 1),
        ],
    )
