"""Data quality queries: rule checks, control total reconciliation and profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from showledger.functions.dates import audit_timestamp
from showledger.model import CONTENT, PAYMENTS, SUBSCRIPTIONS, USERS, VIEWING_LOGS
from showledger.operators import (
    cleaning,
    marts,
    profiling,
    quarantine,
    reconcile,
    rules,
)
from showledger.plans.audit import append_rejected_rows
from showledger.queries.dataset import Dataset
from showledger.sources.warehouse import Warehouse

QUARANTINED_ROWS_TABLE = "quarantine.rows"
BACKFILLED_PAYMENTS_TABLE = "silver.filled_payments"


def dq_age_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return audit rows for cleaned users younger than 5 or older than 120."""
    return _log_violations(spark, data_dir, rules.AGE_RANGE_RULE)


def dq_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return audit rows for cleaned titles with a zero or negative duration."""
    return _log_violations(spark, data_dir, rules.DURATION_RULE)


def dq_fk_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return audit rows for cleaned subscriptions with no matching cleaned user."""
    return _log_violations(spark, data_dir, rules.USER_FK_RULE)


def dq_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return audit rows for cleaned payments with a negative amount."""
    return _log_violations(spark, data_dir, rules.AMOUNT_RULE)


def dq_watch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return audit rows for cleaned views with negative watch time."""
    return _log_violations(spark, data_dir, rules.WATCH_TIME_RULE)


def reconcile_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile silver revenue with the revenue mart total."""
    payments_df, subscriptions_df = Dataset(spark, data_dir).silver(
        PAYMENTS, SUBSCRIPTIONS
    )
    mart_df = marts.revenue_metrics(payments_df, subscriptions_df)
    return reconcile.compare_totals(reconcile.revenue_totals(payments_df, mart_df))


def reconcile_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the distinct user count in silver with the user mart total."""
    (users_df,) = Dataset(spark, data_dir).silver(USERS)
    return reconcile.compare_totals(
        reconcile.user_totals(users_df, marts.user_metrics(users_df))
    )


def reconcile_watch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile silver watch minutes with the content mart total and break down the difference."""
    return reconcile.watch_time_gap(
        *Dataset(spark, data_dir).silver(VIEWING_LOGS, CONTENT)
    )


def revenue_gap_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the monthly difference between gold and silver revenue by cause."""
    return reconcile.revenue_gap_by_month(
        *Dataset(spark, data_dir).silver(PAYMENTS, SUBSCRIPTIONS)
    )


def silver_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each bronze table's rows by outcome: dropped (by reason), flagged or clean."""
    return profiling.count_row_outcomes(Dataset(spark, data_dir).bronze_layer())


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and orphaned keys for all five foreign key relationships."""
    return profiling.count_orphan_references(Dataset(spark, data_dir).bronze_layer())


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate IDs in bronze, whether exact duplicates or conflicting rows."""
    return profiling.find_duplicate_keys(Dataset(spark, data_dir).bronze_layer())


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count, distinct count and value range of every bronze column."""
    return profiling.profile_columns(Dataset(spark, data_dir).bronze_layer())


def genre_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views where the genre logged by the player differs from the catalog genre."""
    return profiling.count_genre_mismatches(
        *Dataset(spark, data_dir).silver(VIEWING_LOGS, CONTENT)
    )


def payment_user_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return payments, backfilling the late-added ``user_id`` from the subscription owner."""
    dataset = Dataset(spark, data_dir)
    backfilled_df = cleaning.backfill_payment_users(
        dataset.bronze(PAYMENTS), dataset.bronze(SUBSCRIPTIONS)
    )
    return Warehouse.scratch(spark).replace(BACKFILLED_PAYMENTS_TABLE, backfilled_df)


def revenue_after_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows that fail the quality rules and report monthly revenue from the rest."""
    bronze = Dataset(spark, data_dir).bronze_layer(USERS, SUBSCRIPTIONS, PAYMENTS)
    annotated_tables = quarantine.add_quarantine_reasons(bronze)
    Warehouse.scratch(spark).replace(
        QUARANTINED_ROWS_TABLE, quarantine.get_quarantined_rows(annotated_tables)
    )
    return quarantine.summarize_monthly_revenue(annotated_tables)


def _log_violations(spark: SparkSession, data_dir: str, rule: rules.Rule) -> DataFrame:
    silver = Dataset(spark, data_dir).silver_layer(rule.entity, USERS)
    flagged_df = rule.audit(silver[rule.entity], silver, audit_timestamp())
    audit_df = append_rejected_rows(Warehouse.scratch(spark), flagged_df)
    return rules.with_offending_values(audit_df, rule)
