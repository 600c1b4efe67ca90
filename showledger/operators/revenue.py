"""Revenue reports on silver tables. As in the marts, payments of any status or sign count."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from showledger.functions.business import money_sum_or_zero, safe_divide, sum_or_zero
from showledger.functions.dates import calendar_months_between, month_timestamp
from showledger.operators.attribution import payments_by_owner, user_profiles
from showledger.operators.marts import count_by_columns, monthly_charges, owner_revenue
from showledger.toolkit.frames import union_by_name


def dashboard_without_fanout(
    users: DataFrame,
    subscriptions: DataFrame,
    payments: DataFrame,
    viewing_logs: DataFrame,
) -> DataFrame:
    """Compute dashboard metrics, counting each payment and view once, in the month it occurred."""
    payment_events = payments_by_owner(payments, subscriptions).select(
        "user_id",
        month_timestamp("payment_date").alias("month"),
        "amount",
        F.lit(1).alias("paid"),
    )
    view_events = viewing_logs.select(
        "user_id",
        month_timestamp("date").alias("month"),
        "watch_time_m",
        F.lit(1).alias("viewed"),
    )
    return (
        union_by_name([payment_events, view_events])
        .groupBy("user_id", "month")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("paid", "viewed", "amount", "watch_time_m")
            )
        )
        .join(user_profiles(users), "user_id")
        .groupBy("month", "country", "age_group")
        .agg(
            F.count("paid").alias("paying_users"),
            F.count("viewed").alias("viewing_users"),
            money_sum_or_zero("amount").alias("total_revenue"),
            sum_or_zero("watch_time_m").alias("total_watch_time"),
        )
    )


def subtotals(
    users: DataFrame, subscriptions: DataFrame, payments: DataFrame
) -> DataFrame:
    """Aggregate revenue and distinct payers for every grouping set of month, country and age group.

    ``rolled_up`` is a bitmask of rolled-up dimensions: 4 for month, 2 for country, 1 for age group.

    A user has one country and one age group, so payer counts are additive across both. Only month
    needs a per-user rollup, which expands the rows 2x instead of the 8x of a full cube.
    """
    user_revenue = (
        payments_by_owner(payments, subscriptions)
        .withColumn("month", month_timestamp("payment_date"))
        .groupingSets([["user_id", "month"], ["user_id"]], "user_id", "month")
        .agg(F.grouping("month").alias("all_months"), F.sum("amount").alias("amount"))
    )
    time_dims = ["all_months", "month"]
    user_dims = ["country", "age_group"]
    grouping_id = (
        F.col("all_months") * 4 + F.grouping("country") * 2 + F.grouping("age_group")
    )
    return (
        user_revenue.join(user_profiles(users), "user_id")
        .groupBy(*time_dims, *user_dims)
        .agg(F.sum("amount").alias("amount"), F.count("*").alias("payers"))
        .groupingSets(
            [
                time_dims + dims
                for dims in (user_dims, user_dims[:1], user_dims[1:], [])
            ],
            *time_dims,
            *user_dims,
        )
        .agg(
            grouping_id.alias("rolled_up"),
            money_sum_or_zero("amount").alias("total_revenue"),
            F.sum("payers").alias("paying_users"),
        )
        .select("rolled_up", "month", *user_dims, "total_revenue", "paying_users")
    )


def by_plan(payments: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Break down the revenue mart by plan, with revenue per payer and month-over-month change."""
    owner_counts = count_by_columns(subscriptions, "subscription_id", "user_id", "plan")
    revenue = F.col("total_revenue")
    plan_window = Window.partitionBy("plan").orderBy("month")
    is_consecutive = (
        calendar_months_between(F.lag("month").over(plan_window), "month") == 1
    )
    return (
        owner_revenue(monthly_charges(payments), owner_counts)
        .groupBy("month", "plan")
        .agg(
            money_sum_or_zero("revenue").alias("total_revenue"),
            F.count_distinct("user_id").alias("paying_users"),
        )
        .withColumns(
            {
                "revenue_per_user": safe_divide(revenue, F.col("paying_users")),
                "revenue_change": F.when(
                    is_consecutive, revenue - F.lag(revenue).over(plan_window)
                ),
            }
        )
    )


def payment_status_mix(payments: DataFrame) -> DataFrame:
    """Break down payments by status for each month and payment method.

    Requires the ``payment_method`` and ``payment_status`` columns.
    """
    method_total = F.sum("payment_count").over(
        Window.partitionBy("month", "payment_method")
    )
    return (
        payments.groupBy(
            month_timestamp("payment_date").alias("month"),
            "payment_method",
            "payment_status",
        )
        .agg(
            F.count("*").alias("payment_count"),
            money_sum_or_zero("amount").alias("total_amount"),
        )
        .withColumn("share", safe_divide(F.col("payment_count"), method_total))
    )
