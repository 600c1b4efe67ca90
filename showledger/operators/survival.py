"""Survival analysis of continuous subscription tenure, with active subscribers right-censored."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from showledger.toolkit.frames import filter_not_null


def merge_subscription_periods(subscriptions: DataFrame, cutoff: date) -> DataFrame:
    """Return each user's continuous subscription spells up to ``cutoff``, with ``first_plan``.

    Duplicate, overlapping and adjacent periods are merged. They are first aggregated to one row
    per user and start date, which bounds each window partition by the number of calendar days.
    """
    start = F.col("start_date")
    last_day = F.least("end_date", F.lit(cutoff))
    user_window = Window.partitionBy("user_id").orderBy(start)
    covered_until = F.max("last_day").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        filter_not_null(subscriptions, "user_id")
        .filter(start <= last_day)
        .groupBy("user_id", start)
        .agg(F.max(last_day).alias("last_day"), F.min("plan").alias("plan"))
        .withColumn("follows_gap", F.datediff(start, covered_until) > 1)
        .withColumn("spell", F.count_if("follows_gap").over(user_window))
        .groupBy("user_id", "spell")
        .agg(
            F.min_by("plan", start).alias("first_plan"),
            (F.datediff(F.max("last_day"), F.min(start)) + 1).alias("tenure_days"),
            (F.max("last_day") == cutoff).alias("is_running"),
        )
    )


def survival_by_plan(subscriptions: DataFrame, cutoff: date) -> DataFrame:
    """Compute the Kaplan-Meier curve for each first plan at every observed tenure."""
    ended = F.col("ended_spells")
    at_risk = F.col("at_risk")
    plan_window = Window.partitionBy("first_plan")
    risk_set_size = F.sum(ended + F.col("running_spells")).over(
        plan_window.orderBy(F.desc("tenure_days"))
    )
    survival = F.product(1 - ended / at_risk).over(plan_window.orderBy("tenure_days"))
    return (
        merge_subscription_periods(subscriptions, cutoff)
        .groupBy("first_plan", "tenure_days")
        .agg(
            F.count_if(~F.col("is_running")).alias("ended_spells"),
            F.count_if("is_running").alias("running_spells"),
        )
        .select(
            "first_plan",
            "tenure_days",
            risk_set_size.alias("at_risk"),
            ended,
            "running_spells",
        )
        .withColumn("survival", survival)
    )
