"""Queries that build individual silver and gold tables or entire layers."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from showledger.model import (
    CONTENT,
    ENTITIES,
    PAYMENTS,
    SUBSCRIPTIONS,
    USERS,
    VIEWING_LOGS,
    Entity,
)
from showledger.operators.rules import extract_rejected_row_id
from showledger.plans import gold, silver, stages
from showledger.plans.audit import REJECTED_ROWS_TABLE
from showledger.plans.inventory import read_row_counts
from showledger.queries.dataset import Dataset
from showledger.sources.warehouse import Warehouse


def silver_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return users with a non-null ID and an age of 0 to 150, dropping exact duplicates."""
    return _write_silver_table(spark, data_dir, USERS)


def silver_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return catalog rows with a non-null ID."""
    return _write_silver_table(spark, data_dir, CONTENT)


def silver_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return subscriptions with a non-null ID, including those with no matching user."""
    return _write_silver_table(spark, data_dir, SUBSCRIPTIONS)


def silver_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return payments with a non-null ID, including their status."""
    return _write_silver_table(spark, data_dir, PAYMENTS)


def silver_viewing_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return views with a non-null ID, parsing the free-text completion flag as a boolean."""
    return _write_silver_table(spark, data_dir, VIEWING_LOGS)


def gold_user_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the mart of user counts by country and age group."""
    return _write_mart(spark, data_dir, gold.USER_MART)


def gold_content_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the mart of viewers and watch minutes by catalog genre."""
    return _write_mart(spark, data_dir, gold.CONTENT_MART)


def gold_revenue_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the mart of revenue and paying users by month."""
    return _write_mart(spark, data_dir, gold.REVENUE_MART)


def gold_dashboard_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the dashboard mart. Per-user fan-out of payments and views inflates its sums."""
    return _write_mart(spark, data_dir, gold.DASHBOARD_MART)


def build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and audit all five silver tables, and return the written and flagged row counts."""
    bronze = Dataset(spark, data_dir).bronze_layer()
    return silver.build_silver(Warehouse.scratch(spark), bronze).summary()


def refresh_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload silver with strict casts, and return the audit rows for rule violations in bronze."""
    run = silver.refresh_silver(
        Warehouse.scratch(spark), Dataset(spark, data_dir).bronze_layer()
    )
    return run.rejected_rows.select("*", extract_rejected_row_id())


def build_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver and then the four marts, and return the control totals of both layers."""
    warehouse = Warehouse.scratch(spark)
    silver.build_silver(warehouse, Dataset(spark, data_dir).bronze_layer())
    return gold.build_gold(warehouse)


def build_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages from the delivered files, log the control totals, and return the dashboard."""
    warehouse = Warehouse.scratch(spark)
    totals_df = stages.run_stages(
        warehouse, "all", Dataset(spark, data_dir).csv_files()
    )["gold"]
    logging.getLogger(__name__).info("Control totals: %s", totals_df.first().asDict())
    return warehouse.read(gold.DASHBOARD_MART.table)


def rerun_silver_and_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts after each of two runs. Layers are overwritten; audit rows are appended."""
    warehouse = Warehouse.scratch(spark)
    bronze = Dataset(spark, data_dir).bronze_layer()
    tables = [
        *(e.silver_table for e in ENTITIES),
        *(m.table for m in gold.MARTS),
        REJECTED_ROWS_TABLE,
    ]

    def build_and_count(count_column: str) -> DataFrame:
        silver.build_silver(warehouse, bronze)
        gold.build_gold(warehouse)
        return read_row_counts(warehouse, tables).withColumnRenamed(
            "row_count", count_column
        )

    return build_and_count("rows_after_first").join(
        build_and_count("rows_after_second"), "table_name"
    )


def _write_silver_table(
    spark: SparkSession, data_dir: str, entity: Entity
) -> DataFrame:
    (df,) = Dataset(spark, data_dir).silver(entity)
    return Warehouse.scratch(spark).replace(entity.silver_table, df)


def _write_mart(spark: SparkSession, data_dir: str, mart: gold.Mart) -> DataFrame:
    return mart.store(
        Warehouse.scratch(spark), Dataset(spark, data_dir).silver_layer(*mart.inputs)
    )
