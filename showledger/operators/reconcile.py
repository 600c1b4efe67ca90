"""Control totals that reconcile silver with gold and break down any discrepancies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showledger.functions.business import money_sum, money_sum_or_zero, sum_or_zero
from showledger.operators.marts import count_by_columns, monthly_charges
from showledger.toolkit.frames import union_by_name


def combine_totals(*totals: DataFrame) -> DataFrame:
    """Combine several single-row DataFrames into one row."""
    combined = union_by_name(totals)
    return combined.agg(*(F.max(name).alias(name) for name in combined.columns))


def revenue_totals(payments: DataFrame, revenue_metrics: DataFrame) -> DataFrame:
    """Return one row with the total revenue in silver payments and in the revenue mart."""
    return union_by_name(
        [payments.select("amount"), revenue_metrics.select("total_revenue")]
    ).agg(
        money_sum("amount").alias("silver_revenue"),
        money_sum("total_revenue").alias("gold_revenue"),
    )


def user_totals(users: DataFrame, user_metrics: DataFrame) -> DataFrame:
    """Return one row with the distinct user count in silver and the user mart total."""
    return union_by_name(
        [users.select("user_id"), user_metrics.select("total_users")]
    ).agg(
        F.count_distinct("user_id").alias("silver_users"),
        F.sum("total_users").alias("gold_users"),
    )


def compare_totals(totals: DataFrame) -> DataFrame:
    """Add ``difference`` (gold minus silver) and ``is_equal`` to a silver and a gold total."""
    silver, gold = map(F.col, totals.columns)
    return totals.withColumns(
        {"difference": gold - silver, "is_equal": gold.eqNullSafe(silver)}
    )


def revenue_gap_by_month(payments: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Reconcile monthly revenue: gold = silver - orphans + fan-out from duplicate subscriptions."""
    silver, orphan, duplicated, gold = _reconciliation_terms(F.col("amount"))
    return (
        monthly_charges(payments)
        .join(
            count_by_columns(subscriptions, "subscription_id"),
            "subscription_id",
            "left",
        )
        .groupBy("month")
        .agg(
            money_sum_or_zero(silver).alias("silver_revenue"),
            sum_or_zero(F.when(F.col("copies").isNull(), F.col("payments"))).alias(
                "orphan_payments"
            ),
            money_sum_or_zero(orphan).alias("orphan_revenue"),
            money_sum_or_zero(duplicated).alias("repeated_revenue"),
            money_sum_or_zero(gold).alias("gold_revenue"),
        )
    )


def watch_time_gap(viewing_logs: DataFrame, content: DataFrame) -> DataFrame:
    """Reconcile the content mart's watch time with silver.

    Returns one row, where gold = silver - orphans + fan-out from duplicate titles.
    """
    silver, orphan, duplicated, gold = _reconciliation_terms(F.col("minutes"))
    return (
        viewing_logs.groupBy("content_id")
        .agg(F.sum("watch_time_m").alias("minutes"))
        .join(count_by_columns(content, "content_id"), "content_id", "left")
        .agg(
            sum_or_zero(silver).alias("silver_minutes"),
            sum_or_zero(orphan).alias("orphan_minutes"),
            sum_or_zero(duplicated).alias("repeated_minutes"),
            sum_or_zero(gold).alias("gold_minutes"),
        )
    )


def _reconciliation_terms(measure: Column) -> tuple[Column, Column, Column, Column]:
    """Return a measure's silver value, orphaned value, excess from join fan-out and gold value."""
    parent_count = F.col("copies")
    return (
        measure,
        F.when(parent_count.isNull(), measure),
        measure * (parent_count - 1),
        measure * parent_count,
    )
