"""Business reports on revenue, subscribers and viewing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from showledger.model import CONTENT, PAYMENTS, SUBSCRIPTIONS, USERS, VIEWING_LOGS
from showledger.operators import billing, revenue, subscribers, survival, viewing
from showledger.operators.cleaning import Layout, clean
from showledger.queries.dataset import Dataset
from showledger.toolkit.frames import filter_not_null


def dashboard_without_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payers, viewers, revenue and minutes by month, country and age, without join fan-out."""
    silver_dfs = Dataset(spark, data_dir).silver(
        USERS, SUBSCRIPTIONS, PAYMENTS, VIEWING_LOGS
    )
    return revenue.dashboard_without_fanout(*silver_dfs)


def revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and distinct payers for every subtotal of month, country and age group."""
    return revenue.subtotals(
        *Dataset(spark, data_dir).silver(USERS, SUBSCRIPTIONS, PAYMENTS)
    )


def revenue_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue, revenue per payer and month-over-month change for each plan."""
    return revenue.by_plan(*Dataset(spark, data_dir).silver(PAYMENTS, SUBSCRIPTIONS))


def payment_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed and refunded portions of mart revenue by month and payment method."""
    bronze_df = Dataset(spark, data_dir).bronze(PAYMENTS)
    return revenue.payment_status_mix(clean(PAYMENTS, bronze_df, Layout(dropped=())))


def revenue_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the monthly change in collected revenue by new, reactivated, churned and retained payers."""
    dataset = Dataset(spark, data_dir)
    return billing.revenue_movements(
        _payments_with_bronze_columns(dataset), *dataset.silver(SUBSCRIPTIONS)
    )


def title_revenue_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute monthly revenue to titles in proportion to each payer's watch time."""
    dataset = Dataset(spark, data_dir)
    return billing.title_revenue(
        _payments_with_bronze_columns(dataset),
        *dataset.silver(SUBSCRIPTIONS, VIEWING_LOGS),
    )


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscriptions that were charged the same amount more than once on the same day."""
    return billing.find_double_charges(*Dataset(spark, data_dir).silver(PAYMENTS))


def gateway_double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find double charges in the payment gateway's ledger, which includes retried charges."""
    return billing.find_double_charges(Dataset(spark, data_dir).gateway_payments())


def failed_payment_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each month's failed payments that were followed by a successful one within 45 days."""
    return billing.failed_payment_recovery(
        _payments_with_bronze_columns(Dataset(spark, data_dir))
    )


def subscriber_survival(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 12, 31)
) -> DataFrame:
    """Return the subscriber survival rate by initial plan and tenure in days."""
    return survival.survival_by_plan(
        *Dataset(spark, data_dir).silver(SUBSCRIPTIONS), cutoff
    )


def user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's lifetime subscriptions, payments and viewing."""
    silver_dfs = Dataset(spark, data_dir).silver(
        USERS, SUBSCRIPTIONS, PAYMENTS, VIEWING_LOGS
    )
    return subscribers.user_summary(*silver_dfs)


def subscription_churn_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return started, ended and active subscription counts and the churn rate by plan and month."""
    return subscribers.monthly_churn(*Dataset(spark, data_dir).silver(SUBSCRIPTIONS))


def plan_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize plan transitions and the gaps between consecutive subscriptions."""
    return subscribers.plan_changes(*Dataset(spark, data_dir).silver(SUBSCRIPTIONS))


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each monthly signup cohort with viewing activity in each later month."""
    return subscribers.cohort_retention(
        *Dataset(spark, data_dir).silver(USERS, VIEWING_LOGS)
    )


def cohort_lifetime_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative revenue per user for each monthly signup cohort."""
    silver_dfs = Dataset(spark, data_dir).silver(USERS, SUBSCRIPTIONS, PAYMENTS)
    return subscribers.cohort_revenue(*silver_dfs)


def viewing_without_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that watched content without an active subscription."""
    silver_dfs = Dataset(spark, data_dir).silver(VIEWING_LOGS, SUBSCRIPTIONS)
    return subscribers.viewing_without_subscription(*silver_dfs)


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts linked by payments for each other's subscriptions."""
    dataset = Dataset(spark, data_dir)
    return subscribers.find_linked_accounts(
        dataset.bronze(PAYMENTS), *dataset.silver(SUBSCRIPTIONS)
    )


def rolling_active_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active viewers over rolling 1-, 7- and 28-day windows for each day."""
    return viewing.rolling_active_viewers(
        *Dataset(spark, data_dir).silver(VIEWING_LOGS)
    )


def top_titles_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most watched titles for each genre and month."""
    return viewing.top_titles_by_genre(
        *Dataset(spark, data_dir).silver(VIEWING_LOGS, CONTENT)
    )


def title_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's completion rate and how much of it is watched."""
    return viewing.title_completion(
        *Dataset(spark, data_dir).silver(CONTENT, VIEWING_LOGS)
    )


def watched_next_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five titles watched immediately after each title, by viewer count."""
    return viewing.top_next_titles(*Dataset(spark, data_dir).silver(VIEWING_LOGS))


def title_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score titles by their centrality in the graph of title-to-title viewing transitions."""
    return viewing.title_centrality(*Dataset(spark, data_dir).silver(VIEWING_LOGS))


def _payments_with_bronze_columns(dataset: Dataset) -> DataFrame:
    """Return silver payment rows with all bronze columns, to distinguish duplicates from corrections."""
    return filter_not_null(dataset.bronze(PAYMENTS), PAYMENTS.id_column)
