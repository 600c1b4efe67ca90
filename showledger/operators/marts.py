"""The four gold marts, computed from silver tables.

Silver tables contain duplicate ids, and the marts are defined over joins that fan out on them. To
avoid materializing the fan-out, each side is pre-aggregated to sums and a row count (``copies``),
which are then multiplied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showledger.functions.business import (
    age_group,
    money_sum,
    money_sum_or_zero,
    sum_or_zero,
)
from showledger.functions.casts import strict_cast
from showledger.functions.dates import month_timestamp
from showledger.model import BIGINT, WIDE_TOTAL
from showledger.toolkit.frames import filter_not_null
from showledger.toolkit.skew import lookup_join


def count_by_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Group by the given columns and return each group's row count as ``copies``."""
    return df.groupBy(*columns).agg(F.count("*").alias("copies"))


def user_demographics(users: DataFrame) -> DataFrame:
    """Return ``user_id``, ``country`` and ``age_group`` for each user row."""
    return users.select(
        "user_id", "country", age_group(F.col("age")).alias("age_group")
    )


def monthly_charges(payments: DataFrame) -> DataFrame:
    """Return the total ``amount`` and number of ``payments`` per subscription and month."""
    return payments.groupBy(
        "subscription_id", month_timestamp("payment_date").alias("month")
    ).agg(F.sum("amount").alias("amount"), F.count("*").alias("payments"))


def owner_revenue(charges: DataFrame, owner_counts: DataFrame) -> DataFrame:
    """Join subscription owners to monthly charges, with ``revenue`` weighted by ``copies``."""
    revenue = F.col("amount") * F.col("copies")
    return lookup_join(owner_counts, charges, "subscription_id").withColumn(
        "revenue", revenue
    )


def monthly_billing(payments: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Aggregate ``billing_rows``, ``amount`` and ``has_payments`` per subscription owner and month.

    A subscription without payments produces one billing row with a null month.
    """
    row_count = F.col("copies")
    payment_rows = F.coalesce("payments", F.lit(1))
    owner_counts = count_by_columns(subscriptions, "subscription_id", "user_id")
    return (
        lookup_join(owner_counts, monthly_charges(payments), "subscription_id", "left")
        .groupBy("user_id", "month")
        .agg(
            F.sum(row_count.cast(WIDE_TOTAL) * payment_rows).alias("billing_rows"),
            F.sum(row_count * F.col("amount")).alias("amount"),
            F.bool_or(F.isnotnull("payments")).alias("has_payments"),
        )
    )


def title_genre_counts(content: DataFrame) -> DataFrame:
    return count_by_columns(content, "content_id", "genre")


def genre_views(
    viewing_logs: DataFrame,
    genre_counts: DataFrame,
    title_counts: DataFrame | None = None,
) -> DataFrame:
    """Join views to their genres in ``title_genre_counts``, weighting ``minutes`` by ``copies``.

    Both join inputs come directly from a shuffle, so adaptive query execution (AQE) handles skewed
    titles. Streaming runs without AQE, and identifies skewed keys from the ``title_counts`` of a
    representative period.
    """
    views = viewing_logs.select("content_id", "user_id", "watch_time_m")
    if title_counts is None:
        joined = views.join(genre_counts, "content_id")
    else:
        joined = lookup_join(views, genre_counts, "content_id", key_counts=title_counts)
    minutes = F.col("watch_time_m") * F.col("copies")
    return joined.select("genre", "user_id", minutes.alias("minutes"))


def user_metrics(users: DataFrame) -> DataFrame:
    """Count distinct users per country and age group. An id found in two groups counts in both."""
    return (
        user_demographics(users)
        .groupBy("country", "age_group")
        .agg(F.count_distinct("user_id").alias("total_users"))
    )


def content_metrics(viewing_logs: DataFrame, content: DataFrame) -> DataFrame:
    """Aggregate distinct viewers and watch time per catalog genre, excluding unknown titles."""
    return (
        genre_views(viewing_logs, title_genre_counts(content))
        .groupBy("genre")
        .agg(
            F.count_distinct("user_id").alias("unique_viewers"),
            F.sum("minutes").alias("total_watch_time"),
        )
    )


def revenue_metrics(
    payments: DataFrame, subscriptions: DataFrame, billing: DataFrame | None = None
) -> DataFrame:
    """Aggregate monthly revenue and distinct paying owners, regardless of payment status or sign.

    Payments for unknown subscriptions are excluded; undated ones are grouped under a null month.
    Pass ``billing`` to reuse a precomputed ``monthly_billing`` result for these tables.
    """
    if billing is None:
        billing = monthly_billing(payments, subscriptions)
    return (
        billing.filter("has_payments")
        .groupBy("month")
        .agg(
            money_sum("amount").alias("total_revenue"),
            F.count("user_id").alias("paying_users"),
        )
    )


def revenue_per_month(revenue: DataFrame) -> DataFrame:
    """Build the revenue mart from the output of ``owner_revenue``."""
    return revenue.groupBy("month").agg(
        money_sum("revenue").alias("total_revenue"),
        F.count_distinct("user_id").alias("paying_users"),
    )


def dashboard_contributions(
    users: DataFrame,
    subscriptions: DataFrame,
    payments: DataFrame,
    viewing_logs: DataFrame,
    billing: DataFrame | None = None,
) -> DataFrame:
    """Compute each user's contribution to each group of the dashboard mart.

    The mart aggregates over left joins from user rows to their billing rows and views. Because
    these joins fan out, ``revenue`` is the amount paid times the number of views, and
    ``watch_time`` is the lifetime minutes times the number of billing rows. A single high-volume
    account can overflow 64 bits, so ``watch_time`` is a ``decimal(38,0)``.
    """
    row_count = F.col("copies")
    one = F.lit(1)
    minutes = F.col("minutes").cast(WIDE_TOTAL)
    if billing is None:
        billing = monthly_billing(payments, filter_not_null(subscriptions, "user_id"))
    view_totals = viewing_logs.groupBy("user_id").agg(
        F.count("*").alias("views"), F.sum("watch_time_m").alias("minutes")
    )
    return (
        count_by_columns(user_demographics(users), "user_id", "country", "age_group")
        .join(view_totals, "user_id", "left")
        .join(billing, "user_id", "left")
        .select(
            "user_id",
            "month",
            "country",
            "age_group",
            F.isnotnull("billing_rows").alias("has_subscription"),
            (F.col("amount") * row_count * F.coalesce("views", one)).alias("revenue"),
            (minutes * row_count * F.coalesce("billing_rows", one)).alias("watch_time"),
        )
    )


def dashboard_metrics(
    users: DataFrame,
    subscriptions: DataFrame,
    payments: DataFrame,
    viewing_logs: DataFrame,
    wide_totals: bool = False,
    billing: DataFrame | None = None,
) -> DataFrame:
    """Aggregate users, subscribers, revenue and minutes per payment month, country and age group.

    The sums are inflated by join fan-out (see ``dashboard_contributions``), and ``paying_users``
    counts every user with a subscription. Existing dashboards rely on these figures; for accurate
    totals, use ``revenue_metrics`` or ``revenue.dashboard_without_fanout``.

    Minutes are summed exactly. A total that overflows ``bigint`` fails the job regardless of ANSI
    mode, unless ``wide_totals`` selects ``decimal(38,0)``. For ``billing`` see ``revenue_metrics``.
    """
    minutes_type = WIDE_TOTAL if wide_totals else BIGINT
    minutes = strict_cast(
        sum_or_zero("watch_time"), WIDE_TOTAL, minutes_type, "total_watch_time"
    )
    return (
        dashboard_contributions(users, subscriptions, payments, viewing_logs, billing)
        .groupBy("month", "country", "age_group")
        .agg(
            F.count("user_id").alias("total_users"),
            F.count_if("has_subscription").alias("paying_users"),
            money_sum_or_zero("revenue").alias("total_revenue"),
            minutes.alias("total_watch_time"),
        )
    )
