"""Queries that compare successive deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showledger.model import ENTITIES, SUBSCRIPTIONS
from showledger.operators import exports, history, ingest
from showledger.plans import incremental
from showledger.plans.bronze import stage_exports
from showledger.queries.dataset import Dataset
from showledger.sources.warehouse import Warehouse


def load_log_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each load's row count and checksums with the previous load of the same table."""
    files_df = exports.validate_exports(
        ingest.dry_run_validation(Dataset(spark, data_dir).csv_files())
    )
    return history.load_changes(files_df.filter(files_df.status == exports.SUCCESS))


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the IDs added, removed and changed by each load of each table."""
    staged = stage_exports(
        Warehouse.scratch(spark), Dataset(spark, data_dir).csv_files()
    )
    return history.snapshot_changes(
        {e: staged.rows(e) for e in ENTITIES}, staged.verdicts.loads
    )


def subscriptions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each export in turn and return the latest state of every subscription ever delivered."""
    warehouse = Warehouse.scratch(spark)
    staged = stage_exports(
        warehouse, Dataset(spark, data_dir).csv_files(), [SUBSCRIPTIONS]
    )
    for delivery in staged.verdicts.loads[SUBSCRIPTIONS]:
        incremental.upsert_subscriptions(
            warehouse, staged.rows(SUBSCRIPTIONS, [delivery])
        )
    return incremental.read_current_subscriptions(warehouse)


def subscription_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each subscription's versions, with validity ranges by delivery date."""
    warehouse = Warehouse.scratch(spark)
    staged = stage_exports(
        warehouse, Dataset(spark, data_dir).csv_files(), [SUBSCRIPTIONS]
    )
    return incremental.write_subscription_versions(warehouse, staged)


def rejected_rows_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all deliveries and report when each rejected ID was flagged and whether it still is."""
    files = Dataset(spark, data_dir).csv_files()
    audit_df = incremental.replay_deliveries(Warehouse.scratch(spark), files)
    (last_delivery,) = files.listing.agg(F.max("delivery_date")).first()
    return history.rejection_history(audit_df, last_delivery)
