"""User and subscription reports built from silver tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from showledger.functions.business import (
    money_sum,
    money_sum_or_zero,
    safe_divide,
    sum_or_zero,
)
from showledger.functions.dates import calendar_months_between, month_start
from showledger.operators.attribution import user_cohorts, payments_by_owner
from showledger.toolkit.frames import filter_not_null, union_by_name
from showledger.toolkit.graphs import connected_components
from showledger.toolkit.sequences import consecutive_pairs
from showledger.toolkit.skew import lookup_join


def user_summary(
    users: DataFrame,
    subscriptions: DataFrame,
    payments: DataFrame,
    viewing_logs: DataFrame,
) -> DataFrame:
    """Return lifetime totals per user. A subscription with two owners counts for both."""
    payment_totals = payments.groupBy("subscription_id").agg(
        F.count("*").alias("payments"), F.sum("amount").alias("amount")
    )
    owners = subscriptions.select("user_id", "subscription_id").distinct()
    billing = (
        lookup_join(owners, payment_totals, "subscription_id", "left")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("subscription_count"),
            F.sum("payments").alias("payment_count"),
            money_sum("amount").alias("total_paid"),
        )
    )
    viewing = viewing_logs.groupBy("user_id").agg(
        F.count("*").alias("view_count"),
        F.sum("watch_time_m").alias("watch_minutes"),
        F.count_distinct("content_id").alias("title_count"),
        F.max("date").alias("last_view"),
    )
    return (
        users.select("user_id")
        .distinct()
        .join(billing, "user_id", "left")
        .join(viewing, "user_id", "left")
        .fillna(0)
    )


def monthly_churn(subscriptions: DataFrame) -> DataFrame:
    """Count started, ended and active subscriptions per plan for each month with a start or end.

    ``churn_rate`` is the share of subscriptions active at the start of the month that end within
    it. Periods that end before they start are excluded.
    """
    start = F.col("start_date")
    end = F.col("end_date")
    first_month = month_start(start)
    last_month = month_start(end)

    def build_event(month: Column, is_start: bool, is_churn: Column) -> Column:
        fields = {"month_start": month, "starts": F.lit(is_start), "churns": is_churn}
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    events = F.array(
        build_event(first_month, True, F.lit(False)),
        build_event(last_month, False, first_month < last_month),
    )
    net_change = F.col("started") - F.col("ended")
    active_at_end = F.sum(net_change).over(
        Window.partitionBy("plan").orderBy("month_start")
    )
    return (
        filter_not_null(subscriptions, "start_date")
        .filter(end.isNull() | (end >= start))
        .select("subscription_id", "plan", "start_date", "end_date")
        .distinct()
        .select("plan", F.inline(events))
        .filter(F.col("month_start").isNotNull())
        .groupBy("plan", "month_start")
        .agg(
            F.count_if("starts").alias("started"),
            F.count_if(~F.col("starts")).alias("ended"),
            F.count_if("churns").alias("churned"),
        )
        .select(
            "plan",
            "month_start",
            (active_at_end - net_change).alias("active_at_start"),
            "started",
            "ended",
            active_at_end.alias("active_at_end"),
            safe_divide(F.col("churned"), active_at_end - net_change).alias(
                "churn_rate"
            ),
        )
    )


def plan_changes(subscriptions: DataFrame) -> DataFrame:
    """Count plan-to-plan transitions and compute the mean gap in days between subscriptions."""
    dedup_order = F.struct(
        "start_date", F.isnull("plan"), "plan", F.isnull("end_date"), "end_date"
    )
    periods = (
        filter_not_null(subscriptions, "user_id", "start_date")
        .groupBy("user_id", "subscription_id")
        .agg(F.min(dedup_order).alias("chosen"))
        .select("user_id", "subscription_id", "chosen.*")
    )
    order_by = ["start_date", "subscription_id", "plan", "end_date"]
    return (
        consecutive_pairs(periods, "user_id", order_by)
        .groupBy(
            F.col("earlier.plan").alias("from_plan"),
            F.col("later.plan").alias("to_plan"),
        )
        .agg(
            F.count("*").alias("move_count"),
            F.count_distinct("user_id").alias("user_count"),
            F.avg(F.datediff("later.start_date", "earlier.end_date")).alias(
                "mean_gap_days"
            ),
        )
    )


def cohort_retention(users: DataFrame, viewing_logs: DataFrame) -> DataFrame:
    """Compute the share of each signup cohort with at least one view in each month since signup."""
    cohorts = user_cohorts(users)
    active_months = viewing_logs.select(
        "user_id", month_start("date").alias("month")
    ).distinct()
    return (
        _group_by_cohort_age(active_months, cohorts)
        .agg(F.count("*").alias("active_users"))
        .join(_cohort_sizes(cohorts), "cohort_month")
        .select("cohort_month", "months_since_signup", "cohort_users", "active_users")
        .withColumn(
            "retention", safe_divide(F.col("active_users"), F.col("cohort_users"))
        )
    )


def cohort_revenue(
    users: DataFrame, subscriptions: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compute monthly, cumulative and cumulative per-user revenue by signup cohort and its age."""
    cohorts = user_cohorts(users)
    monthly_payments = (
        payments_by_owner(payments, subscriptions)
        .groupBy("user_id", month_start("payment_date").alias("month"))
        .agg(F.sum("amount").alias("amount"))
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since_signup")
    return (
        _group_by_cohort_age(monthly_payments, cohorts)
        .agg(money_sum_or_zero("amount").alias("revenue"))
        .withColumn("cumulative_revenue", F.sum("revenue").over(cohort_window))
        .join(_cohort_sizes(cohorts), "cohort_month")
        .withColumn(
            "revenue_per_user",
            safe_divide(F.col("cumulative_revenue"), F.col("cohort_users")),
        )
    )


def _group_by_cohort_age(user_months: DataFrame, cohorts: DataFrame) -> GroupedData:
    return (
        user_months.join(cohorts, "user_id")
        .withColumn(
            "months_since_signup", calendar_months_between("cohort_month", "month")
        )
        .filter(F.col("months_since_signup") >= 0)
        .groupBy("cohort_month", "months_since_signup")
    )


def _cohort_sizes(cohorts: DataFrame) -> DataFrame:
    return cohorts.groupBy("cohort_month").agg(F.count("*").alias("cohort_users"))


def viewing_without_subscription(
    viewing_logs: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Find accounts with views on days when they had no active subscription.

    To avoid a range join, views and subscriptions are aggregated to one row per user and day, and
    each day is compared with the running maximum end date. This also bounds each user's window
    partition by the number of calendar days.
    """
    views = filter_not_null(viewing_logs, "user_id", "date").select(
        "user_id", "date", F.lit(1).alias("views"), "watch_time_m"
    )
    subscription_starts = filter_not_null(
        subscriptions, "user_id", "start_date"
    ).select(
        "user_id",
        F.col("start_date").alias("date"),
        F.coalesce(F.unix_date("end_date"), F.lit(2**31 - 1)).alias("last_day"),
    )
    covered_until = F.max("last_day").over(
        Window.partitionBy("user_id").orderBy("date")
    )
    is_uncovered = F.col("uncovered")
    return (
        union_by_name([views, subscription_starts])
        .groupBy("user_id", "date")
        .agg(
            F.count("views").alias("views"),
            F.sum("watch_time_m").alias("minutes"),
            F.max("last_day").alias("last_day"),
        )
        .withColumn(
            "uncovered",
            (F.col("views") > 0)
            & ~(covered_until >= F.unix_date("date")).eqNullSafe(True),
        )
        .groupBy("user_id")
        .agg(
            F.sum("views").alias("view_count"),
            F.sum(F.when(is_uncovered, F.col("views"))).alias("uncovered_views"),
            sum_or_zero(F.when(is_uncovered, F.col("minutes"))).alias(
                "uncovered_minutes"
            ),
            F.min(F.when(is_uncovered, F.col("date"))).alias("first_uncovered"),
            F.max(F.when(is_uncovered, F.col("date"))).alias("last_uncovered"),
        )
        .filter(F.col("uncovered_views") > 0)
    )


def find_linked_accounts(payments: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Group accounts linked, directly or transitively, by paying for each other's subscriptions.

    ``payments`` must include the payer's ``user_id``, as in bronze. All payers and owners of a
    subscription belong to one connected component, so each gets a single edge to their minimum
    ``user_id`` instead of pairwise edges.
    """
    columns = ["subscription_id", "user_id"]
    payers = filter_not_null(payments, "payment_id", *columns).select(
        *columns, F.lit(True).alias("pays")
    )
    owners = filter_not_null(subscriptions, *columns).select(
        *columns, F.lit(False).alias("pays")
    )
    account_roles = union_by_name([payers, owners]).distinct()
    shared_subscriptions = (
        account_roles.groupBy("subscription_id")
        .agg(
            F.min("user_id").alias("b"),
            (F.min("user_id") != F.max("user_id")).alias("several_accounts"),
            (F.min("pays") != F.max("pays")).alias("both_roles"),
        )
        .filter(F.col("several_accounts") & F.col("both_roles"))
    )
    edges = lookup_join(account_roles, shared_subscriptions, "subscription_id").select(
        F.col("user_id").alias("a"), "b"
    )
    components = connected_components(edges)
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup_join(components, groups, "component").select(
        F.col("node").alias("user_id"), "group_id", "group_size"
    )
