"""Quarantine users, subscriptions and payments that fail quality rules, instead of only logging.

Quarantining a row cascades to the rows that depend on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showledger.functions.business import money_sum_or_zero, row_to_json, sum_or_zero
from showledger.functions.dates import month_timestamp
from showledger.model import PAYMENTS, SUBSCRIPTIONS, USERS, Entity, Layer
from showledger.operators.rules import (
    AGE_RANGE_RULE,
    AMOUNT_RULE,
    SUBSCRIPTION_FK_RULE,
    USER_FK_RULE,
)
from showledger.toolkit.checkpoints import checkpointed
from showledger.toolkit.frames import filter_not_null, union_by_name
from showledger.toolkit.skew import lookup_join

MISSING_ID = "Id is missing"
MISSING_AGE = "Age is missing"
INVALID_USER = "User does not exist or is quarantined"
INVALID_SUBSCRIPTION = "Subscription does not exist or is quarantined"


def add_quarantine_reasons(bronze: Layer) -> dict[Entity, DataFrame]:
    """Add a quarantine ``reason`` to bronze users, subscriptions and payments; null if valid."""
    flagged = F.col("flagged")

    def add_reason(entity: Entity, marked_df: DataFrame, reason: Column) -> DataFrame:
        reason = F.when(F.isnull(entity.id_column), MISSING_ID).otherwise(reason)
        return marked_df.withColumn("reason", reason).drop("flagged")

    users = add_reason(
        USERS,
        AGE_RANGE_RULE.mark(bronze[USERS], {}),
        F.when(F.isnull("age"), MISSING_AGE).when(flagged, AGE_RANGE_RULE.reason),
    )
    subscriptions = add_reason(
        SUBSCRIPTIONS,
        USER_FK_RULE.mark(bronze[SUBSCRIPTIONS], {USERS: _filter_valid_rows(users)}),
        F.when(flagged, INVALID_USER),
    ).transform(checkpointed)
    payments = add_reason(
        PAYMENTS,
        SUBSCRIPTION_FK_RULE.mark(
            bronze[PAYMENTS], {SUBSCRIPTIONS: _filter_valid_rows(subscriptions)}
        ),
        F.when(AMOUNT_RULE.fails(F.col("amount")), AMOUNT_RULE.reason).when(
            flagged, INVALID_SUBSCRIPTION
        ),
    )
    return {USERS: users, SUBSCRIPTIONS: subscriptions, PAYMENTS: payments}


def get_quarantined_rows(validated_tables: Layer) -> DataFrame:
    """Return the quarantined rows as JSON, with their table name and reason."""
    return union_by_name(
        filter_not_null(df, "reason").select(
            F.lit(entity.bronze_table).alias("table_name"),
            "reason",
            row_to_json(entity.columns).alias("row_data"),
        )
        for entity, df in validated_tables.items()
    )


def summarize_monthly_revenue(validated_tables: Layer) -> DataFrame:
    """Summarize valid and quarantined payments per month. Each payment counts once."""
    is_valid = F.isnull("reason")
    amount = F.col("amount")
    charges = checkpointed(
        filter_not_null(validated_tables[PAYMENTS], "payment_id")
        .groupBy("subscription_id", month_timestamp("payment_date").alias("month"))
        .agg(
            F.count_if(is_valid).alias("passed"),
            F.sum(F.when(is_valid, amount)).alias("passed_amount"),
            F.count_if(~is_valid).alias("held"),
            F.sum(F.when(~is_valid, amount)).alias("held_amount"),
        )
    )
    owners = (
        _filter_valid_rows(validated_tables[SUBSCRIPTIONS])
        .select("subscription_id", "user_id")
        .distinct()
    )
    paid_months = charges.filter(F.col("passed") > 0).select("subscription_id", "month")
    payers = lookup_join(owners, paid_months, "subscription_id")
    return (
        union_by_name([charges, payers])
        .groupBy("month")
        .agg(
            sum_or_zero("passed").alias("passed_payments"),
            money_sum_or_zero("passed_amount").alias("total_revenue"),
            F.count_distinct("user_id").alias("paying_users"),
            sum_or_zero("held").alias("quarantined_payments"),
            money_sum_or_zero("held_amount").alias("quarantined_amount"),
        )
    )


def _filter_valid_rows(df: DataFrame) -> DataFrame:
    return df.filter(F.isnull("reason"))
