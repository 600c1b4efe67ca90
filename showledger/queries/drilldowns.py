"""Drill-down queries that expose individual pipeline steps for debugging metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from showledger.functions import headers
from showledger.functions.business import age_group, money_sum, row_to_json, sum_or_zero
from showledger.functions.csv_text import split_records
from showledger.functions.dates import audit_timestamp, month_timestamp
from showledger.model import (
    CONTENT,
    ENTITIES,
    PAYMENTS,
    SUBSCRIPTIONS,
    USERS,
    VIEWING_LOGS,
    YEAR_COLUMNS,
)
from showledger.operators import ingest, marts, rules
from showledger.operators.cleaning import COMPACT, clean, has_valid_age
from showledger.plans.audit import append_rejected_rows
from showledger.plans.bronze import stage_exports
from showledger.queries.dataset import Dataset
from showledger.sources.warehouse import Warehouse
from showledger.toolkit.frames import filter_not_null, union_by_name
from showledger.toolkit.skew import lookup_join


def delivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed records of all valid files as JSON, to trace a row to its source file."""
    staged = stage_exports(
        Warehouse.scratch(spark), Dataset(spark, data_dir).csv_files()
    )
    valid_files_df = ingest.filter_valid_files(staged.verdicts.files).select(
        "file_id", ingest.bronze_table_name()
    )
    records_df = union_by_name(
        staged.records.filter(ingest.is_entity_file([entity])).select(
            "file_id", row_to_json(entity.columns).alias("row_data")
        )
        for entity in ENTITIES
    )
    return lookup_join(records_df, valid_files_df, "file_id")


def records_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per non-empty entity file, valid or not, to show what a failed load omitted."""
    return (
        Dataset(spark, data_dir)
        .csv_files()
        .blocks.filter(ingest.is_entity_file())
        .groupBy("file_id")
        .agg(F.sum(F.size(split_records(F.col("block")))).alias("record_count"))
        .filter(F.col("record_count") > 0)
    )


def headers_with_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headers whose whitespace is stripped or replaced by column name normalization."""
    return _header_usage(
        spark, data_dir, F.col("column_name") == _normalized_header_name()
    )


def index_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exporter's row index headers and the ID columns they map to."""
    return _header_usage(
        spark, data_dir, _normalized_header_name().isin(*headers.INDEX_COLUMNS)
    )


def dropped_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headers of columns dropped during ingestion."""
    return _header_usage(spark, data_dir, F.isnull("column_name"))


def parsed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw date string in the valid files with its parsed date."""
    return _parsed_values(spark, data_dir, ingest.DATE_COLUMNS, "date")


def parsed_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw string in the catalog's year column with its parsed year."""
    return _parsed_values(spark, data_dir, YEAR_COLUMNS, "bigint")


def parsed_completion_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views by raw completion flag and its parsed boolean value."""
    (logs_df,) = Dataset(spark, data_dir).silver(VIEWING_LOGS)
    return logs_df.groupBy("completion_flag", "completed").agg(
        F.count("*").alias("view_count")
    )


def rows_without_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze rows with a null ID as JSON. Cleaning drops these without an audit row."""
    return union_by_name(
        df.filter(F.isnull(entity.id_column)).select(
            F.lit(entity.name).alias("table_name"),
            row_to_json(df.columns).alias("row_data"),
        )
        for entity, df in Dataset(spark, data_dir).bronze_layer().items()
    )


def compact_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned catalog in the compact layout, whose year column is ``release_year``."""
    return clean(CONTENT, Dataset(spark, data_dir).bronze(CONTENT), COMPACT)


def complete_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze payments with no nulls in the columns required for monthly revenue."""
    payments_df = Dataset(spark, data_dir).bronze(PAYMENTS)
    return filter_not_null(
        payments_df, "payment_id", "subscription_id", "amount", "payment_date"
    )


def users_with_valid_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze users that pass the cleaning age filter, before ID checks and deduplication."""
    return Dataset(spark, data_dir).bronze(USERS).filter(has_valid_age())


def negative_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze payments that violate the amount rule, as typed rows with method and payer."""
    return rules.AMOUNT_RULE.violations(Dataset(spark, data_dir).bronze(PAYMENTS), {})


def orphan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned payments with no matching subscription, which the revenue mart excludes."""
    silver = Dataset(spark, data_dir).silver_layer(PAYMENTS, SUBSCRIPTIONS)
    return rules.SUBSCRIPTION_FK_RULE.violations(silver[PAYMENTS], silver)


def distinct_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate cleaned subscriptions and count each row's ``copies``, which multiply its revenue."""
    (subscriptions_df,) = Dataset(spark, data_dir).silver(SUBSCRIPTIONS)
    return marts.count_by_columns(subscriptions_df, *subscriptions_df.columns)


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all five quality rules on the cleaned tables, then write and return the audit rows."""
    silver = Dataset(spark, data_dir).silver_layer()
    flagged_df = rules.audit(silver, silver, audit_timestamp())
    return append_rejected_rows(Warehouse.scratch(spark), flagged_df)


def rejections_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged rows by run timestamp and rule."""
    by_run = rejected_rows(spark, data_dir).groupBy("rejected_at", "rule_name")
    return by_run.agg(F.count("*").alias("flagged_rows"))


def users_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users by age within each age group of the user mart."""
    (users_df,) = Dataset(spark, data_dir).silver(USERS)
    by_age = users_df.groupBy(age_group(F.col("age")).alias("age_group"), "age")
    return by_age.agg(F.count_distinct("user_id").alias("total_users"))


def signups_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new users per month, using the revenue mart's month key so the two can be joined."""
    (users_df,) = Dataset(spark, data_dir).silver(USERS)
    by_month = users_df.groupBy(month_timestamp("signup_date").alias("month"))
    return by_month.agg(F.count_distinct("user_id").alias("new_users"))


def charges_by_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum payments per subscription ID, including unmatched IDs; null if all amounts are null."""
    (payments_df,) = Dataset(spark, data_dir).silver(PAYMENTS)
    return payments_df.groupBy("subscription_id").agg(
        money_sum("amount").alias("total_paid")
    )


def revenue_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the revenue mart by subscription, owner and month."""
    payments_df, subscriptions_df = Dataset(spark, data_dir).silver(
        PAYMENTS, SUBSCRIPTIONS
    )
    owners_df = marts.count_by_columns(subscriptions_df, "subscription_id", "user_id")
    revenue_df = marts.owner_revenue(marts.monthly_charges(payments_df), owners_df)
    return revenue_df.select("subscription_id", "user_id", "month", "revenue")


def dashboard_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the dashboard mart by user to identify accounts that inflate its totals."""
    silver = Dataset(spark, data_dir).silver(
        USERS, SUBSCRIPTIONS, PAYMENTS, VIEWING_LOGS
    )
    return marts.dashboard_contributions(*silver)


def viewers_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct viewers per title in the logs, including titles missing from the catalog."""
    (logs_df,) = Dataset(spark, data_dir).silver(VIEWING_LOGS)
    return logs_df.groupBy("content_id").agg(
        F.count_distinct("user_id").alias("unique_viewers")
    )


def minutes_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum watch minutes per title in the catalog or the logs; 0 for titles with no views."""
    logs_df, content_df = Dataset(spark, data_dir).silver(VIEWING_LOGS, CONTENT)
    by_title = union_by_name([logs_df, content_df.select("content_id")]).groupBy(
        "content_id"
    )
    return by_title.agg(sum_or_zero("watch_time_m").alias("watch_minutes"))


def viewing_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate viewers, titles and minutes by viewing month, a grain that no mart provides."""
    (logs_df,) = Dataset(spark, data_dir).silver(VIEWING_LOGS)
    return logs_df.groupBy(month_timestamp("date").alias("month")).agg(
        *_viewing_measures()
    )


def viewing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate viewers, titles and minutes across all cleaned views into a single row."""
    (logs_df,) = Dataset(spark, data_dir).silver(VIEWING_LOGS)
    return logs_df.agg(*_viewing_measures())


def _viewing_measures() -> list[Column]:
    return [
        F.count_distinct("user_id").alias("viewers"),
        F.count_distinct("content_id").alias("titles"),
        F.sum("watch_time_m").alias("watch_minutes"),
        F.sum(F.when(F.col("completed"), F.col("watch_time_m"))).alias(
            "completed_minutes"
        ),
    ]


def _normalized_header_name() -> Column:
    return headers.normalize_name(F.col("raw_name"), F.col("column_index"))


def _header_usage(spark: SparkSession, data_dir: str, condition: Column) -> DataFrame:
    return (
        ingest.header_mapping(Dataset(spark, data_dir).csv_files())
        .filter(condition & ~F.col("raw_name").eqNullSafe(F.col("column_name")))
        .groupBy("raw_name", "column_name")
        .agg(F.count_distinct("file_id").alias("file_count"))
    )


def _parsed_values(
    spark: SparkSession, data_dir: str, columns: Sequence[str], data_type: str
) -> DataFrame:
    parsed_df = ingest.preview_parsed_values(
        Dataset(spark, data_dir).csv_files(), columns
    )
    return parsed_df.withColumn("loads_as", F.col("loads_as").cast(data_type))
