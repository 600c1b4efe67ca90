"""Queries that inspect delivered CSV files and ingest them into bronze."""

from __future__ import annotations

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
from showledger.operators import ingest
from showledger.plans import bronze
from showledger.plans.audit import RUN_COLUMN
from showledger.plans.load_logs import FAILURE_LOG_TABLE, LOAD_LOG_TABLE
from showledger.queries.dataset import Dataset
from showledger.sources.warehouse import Warehouse


def file_checksum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and MD5 of every delivered file, valid or not; null for unreadable files."""
    manifest_df = Dataset(spark, data_dir).csv_files().manifest
    return manifest_df.select("file_id", "file_name", "size_bytes", "checksum")


def csv_header_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header-to-column mapping used to load each file."""
    return ingest.header_mapping(Dataset(spark, data_dir).csv_files())


def csv_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load and return each entity file's record count or failure reason."""
    return (
        ingest.dry_run_validation(Dataset(spark, data_dir).csv_files())
        .filter(ingest.is_entity_file())
        .select("file_id", "file_name", "verdict", "record_count")
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types for each valid file to detect schema drift in the exporter."""
    return ingest.infer_column_types(Dataset(spark, data_dir).csv_files())


def coerced_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the dates and years that ingestion silently coerces to null."""
    return ingest.coerced_values(Dataset(spark, data_dir).csv_files())


def build_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all deliveries into the five bronze tables and report each export's outcome."""
    run = bronze.build_bronze(
        Warehouse.scratch(spark), Dataset(spark, data_dir).csv_files()
    )
    return run.outcomes.drop("held_delivery")


def load_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all deliveries and return the load log, with each loaded file's row count and checksum."""
    return (
        _build_bronze_warehouse(spark, data_dir, *ENTITIES)
        .read(LOAD_LOG_TABLE)
        .drop("path", "stamp", RUN_COLUMN)
    )


def load_failure_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every missing export and invalid file, with the failing record, column and value."""
    detail_columns = "record_number", "column_name", "bad_value"
    failures_df = _build_bronze_warehouse(spark, data_dir, *ENTITIES).read(
        FAILURE_LOG_TABLE
    )
    return failures_df.select(
        "delivery_date", "table_name", "file_id", "verdict", *detail_columns
    )


def load_bronze_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze users and return the typed records of the latest valid export."""
    return _load_bronze_table(spark, data_dir, USERS)


def load_bronze_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bronze catalog and return the typed records of the latest valid export."""
    return _load_bronze_table(spark, data_dir, CONTENT)


def load_bronze_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze subscriptions and return the typed records of the latest valid export."""
    return _load_bronze_table(spark, data_dir, SUBSCRIPTIONS)


def load_bronze_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze payments and return the typed records of the latest valid export."""
    return _load_bronze_table(spark, data_dir, PAYMENTS)


def load_bronze_viewing_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze viewing logs and return the typed records of the latest valid export."""
    return _load_bronze_table(spark, data_dir, VIEWING_LOGS)


def _load_bronze_table(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    return _build_bronze_warehouse(spark, data_dir, entity).read(entity.bronze_table)


def _build_bronze_warehouse(
    spark: SparkSession, data_dir: str, *entities: Entity
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    bronze.build_bronze(warehouse, Dataset(spark, data_dir).csv_files(), entities)
    return warehouse
