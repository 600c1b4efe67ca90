"""Streaming queries that process all available input and return the stored results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from showledger.model import (
    CONTENT,
    PAYMENTS,
    SUBSCRIPTIONS,
    USERS,
    VIEWING_LOGS,
    Entity,
)
from showledger.operators.cleaning import clean
from showledger.operators.rules import AUDIT_SCHEMA, extract_rejected_row_id
from showledger.plans.audit import REJECTED_ROWS_TABLE
from showledger.plans.gold import CONTENT_MART, REVENUE_MART
from showledger.queries.dataset import Dataset
from showledger.sources.warehouse import Warehouse
from showledger.streaming import layers, marts
from showledger.streaming.runtime import await_streams


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage valid files and quarantine invalid ones as they arrive, and count both per export."""
    warehouse = Warehouse.scratch(spark)
    await_streams(
        layers.ingest_files(warehouse, Dataset(spark, data_dir).landing_stream())
    )
    return layers.ingest_report(warehouse)


def stream_silver_viewing_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the bronze viewing log stream and return the resulting silver table."""
    warehouse = Warehouse.scratch(spark)
    logs_df = Dataset(spark, data_dir).bronze_stream(VIEWING_LOGS)
    await_streams(layers.start_silver_stream(warehouse, VIEWING_LOGS, logs_df))
    return warehouse.read(VIEWING_LOGS.silver_table)


def stream_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the subscription, payment and viewing log streams and return their shared audit table."""
    warehouse = Warehouse.scratch(spark)
    dataset = Dataset(spark, data_dir)
    streams = {
        entity: dataset.bronze_stream(entity)
        for entity in (SUBSCRIPTIONS, PAYMENTS, VIEWING_LOGS)
    }
    await_streams(
        *layers.start_audit_streams(warehouse, streams, dataset.silver_layer(USERS))
    )
    row_id = extract_rejected_row_id().cast("bigint").alias("row_id")
    return warehouse.read(REJECTED_ROWS_TABLE).select(
        *AUDIT_SCHEMA.fieldNames(), row_id
    )


def stream_content_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the genre mart incrementally from the viewing log stream."""
    warehouse = Warehouse.scratch(spark)
    dataset = Dataset(spark, data_dir)
    logs_df = _silver_stream(dataset, VIEWING_LOGS)
    await_streams(
        marts.maintain_content_metrics(
            warehouse, logs_df, *dataset.silver(CONTENT, VIEWING_LOGS)
        )
    )
    return warehouse.read(CONTENT_MART.table)


def stream_revenue_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the revenue mart incrementally from the payment and subscription streams."""
    warehouse = Warehouse.scratch(spark)
    dataset = Dataset(spark, data_dir)
    streams = _silver_stream(dataset, PAYMENTS), _silver_stream(dataset, SUBSCRIPTIONS)
    await_streams(*marts.maintain_revenue_metrics(warehouse, *streams))
    return warehouse.read(REVENUE_MART.table)


def stream_daily_viewing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily views and watch minutes from a stream with duplicate and late logs."""
    warehouse = Warehouse.scratch(spark)
    dataset = Dataset(spark, data_dir)
    await_streams(
        marts.maintain_daily_viewing(warehouse, _silver_stream(dataset, VIEWING_LOGS))
    )
    return warehouse.read(marts.DAILY_VIEWING_TABLE)


def _silver_stream(dataset: Dataset, entity: Entity) -> DataFrame:
    return clean(entity, dataset.bronze_stream(entity))
