"""Resolve duplicate ids for reports that must count each payment and user exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showledger.functions.business import age_group
from showledger.functions.dates import month_start
from showledger.toolkit.frames import filter_not_null
from showledger.toolkit.skew import lookup_join


def user_profiles(users: DataFrame) -> DataFrame:
    """Return one ``country`` and ``age_group`` per user.

    Duplicates are resolved by highest age, then by the first non-null country in sort order.
    """
    sort_key = F.struct(-F.col("age"), F.isnull("country"), "country", "age")
    return (
        users.groupBy("user_id")
        .agg(F.min(sort_key).alias("chosen"))
        .select(
            "user_id",
            "chosen.country",
            age_group(F.col("chosen.age")).alias("age_group"),
        )
    )


def user_cohorts(users: DataFrame) -> DataFrame:
    """Return the earliest signup month as ``cohort_month`` for each user with a signup date."""
    return (
        filter_not_null(users, "signup_date")
        .groupBy("user_id")
        .agg(month_start(F.min("signup_date")).alias("cohort_month"))
    )


def payments_by_owner(
    payments: DataFrame,
    subscriptions: DataFrame,
    value_column: str = "amount",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Attribute each payment's date and ``value_column`` to its subscription's lowest ``user_id``.

    See ``lookup_join`` for ``key_counts``.
    """
    owners = (
        filter_not_null(subscriptions, "user_id")
        .groupBy("subscription_id")
        .agg(F.min("user_id").alias("user_id"))
    )
    charges = payments.select("subscription_id", "payment_date", value_column)
    attributed_charges = lookup_join(
        charges, owners, "subscription_id", key_counts=key_counts
    )
    return attributed_charges.drop("subscription_id")
