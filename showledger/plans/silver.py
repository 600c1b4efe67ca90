"""Write the silver tables and their data quality audit rows."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from showledger.functions.dates import audit_timestamp
from showledger.model import ENTITIES, SUBSCRIPTIONS, USERS, Entity, Layer
from showledger.operators import rules
from showledger.operators.cleaning import (
    BY_METHOD,
    OPTIONAL_COLUMNS,
    STANDARD,
    Layout,
    clean,
)
from showledger.operators.profiling import summarize_silver_layer
from showledger.plans.audit import REJECTED_ROWS_TABLE, publish_rejected_rows
from showledger.sources.warehouse import Snapshot, Warehouse, conform_to_schema
from showledger.toolkit.concurrency import map_concurrently
from showledger.toolkit.sizing import session_settings

# Spark sorts each task's rows by output partition unless the writer limit exceeds the partition count.
_UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": 3}


@dataclass(frozen=True)
class SilverRun:
    """The tables written and the audit rows appended by a silver run."""

    tables: Layer
    rejected_rows: DataFrame

    def summary(self) -> DataFrame:
        """Return each table's rule and its row, distinct ID and flagged row counts for this run."""
        return summarize_silver_layer(self.tables, self.rejected_rows)


def build_silver(
    warehouse: Warehouse,
    bronze: Layer,
    layout: Layout = STANDARD,
    run_time: datetime | None = None,
    run_id: str | None = None,
) -> SilverRun:
    """Overwrite the silver tables for the entities in ``bronze`` and audit the cleaned rows.

    Rerunning with the same ``run_id`` replaces that run's audit rows.
    """
    cleaned = {entity: clean(entity, df, layout) for entity, df in bronze.items()}
    return _write_audit_publish(warehouse, cleaned, run_time, run_id)


def refresh_silver(
    warehouse: Warehouse,
    bronze: Layer,
    layout: Layout = BY_METHOD,
    run_time: datetime | None = None,
) -> SilverRun:
    """Reload the silver tables and audit the bronze rows, including those dropped by cleaning.

    Bronze may store dates and numbers as strings. Casts are strict: one invalid value fails the
    refresh and leaves all tables unchanged. Existing tables keep their schema, including added
    columns, except that the optional columns of ``layout`` replace those of any other layout.
    """

    def clean_and_conform(entity: Entity) -> DataFrame:
        df = clean(entity, bronze[entity], layout)
        if not warehouse.exists(entity.silver_table):
            return df
        return conform_to_schema(
            df, _evolve_schema(warehouse.read(entity.silver_table).schema, df.schema)
        )

    return _write_audit_publish(
        warehouse, {e: clean_and_conform(e) for e in bronze}, run_time, audited=bronze
    )


def read_silver(warehouse: Warehouse) -> dict[Entity, DataFrame]:
    return {entity: warehouse.read(entity.silver_table) for entity in ENTITIES}


def _evolve_schema(stored_schema: StructType, cleaned_schema: StructType) -> StructType:
    """Swap new columns in for the stored schema's obsolete optional columns and append the rest."""
    obsolete_names = OPTIONAL_COLUMNS.difference(cleaned_schema.names)
    new_fields = (
        field for field in cleaned_schema if field.name not in stored_schema.names
    )
    fields = [
        next(new_fields, None) if field.name in obsolete_names else field
        for field in stored_schema
    ]
    return StructType([*filter(None, fields), *new_fields])


def _write_audit_publish(
    warehouse: Warehouse,
    cleaned: Layer,
    run_time: datetime | None,
    run_id: str | None = None,
    audited: Layer | None = None,
) -> SilverRun:
    """Stage all output before publishing, so a failure on bad data leaves every table unchanged.

    Quality rules run against ``audited`` if provided, otherwise against the staged rows.
    """
    spark = warehouse.spark
    rejected_at = audit_timestamp(run_time)
    parent_tables = {}
    if SUBSCRIPTIONS in cleaned and USERS not in cleaned:
        parent_tables[USERS] = warehouse.read(USERS.silver_table)

    def stage_table(entity: Entity) -> tuple[Snapshot, DataFrame]:
        if audited:
            return (
                warehouse.stage(entity.silver_table, cleaned[entity]),
                audited[entity],
            )
        return _stage_with_audit_candidates(warehouse, entity, cleaned[entity])

    with session_settings(spark, _UNSORTED_WRITE_SETTINGS):
        staged = map_concurrently(spark, stage_table, cleaned)
    snapshots = {entity: snapshot for entity, (snapshot, _) in staged.items()}
    candidates = {entity: df for entity, (_, df) in staged.items()}
    tables = {
        entity: warehouse.open(snapshot) for entity, snapshot in snapshots.items()
    }
    rejected = warehouse.stage(
        REJECTED_ROWS_TABLE,
        rules.audit(candidates, parent_tables | tables, rejected_at),
    )

    map_concurrently(
        spark, lambda e: warehouse.publish(e.silver_table, snapshots[e]), snapshots
    )
    publish_rejected_rows(warehouse, rejected, run_id)
    return SilverRun(tables, warehouse.open(rejected))


def _stage_with_audit_candidates(
    warehouse: Warehouse, entity: Entity, df: DataFrame
) -> tuple[Snapshot, DataFrame]:
    """Stage a silver table and return its snapshot and the rows that may violate its rule.

    Rows that fail a value rule are also written to a second partition in the same pass, so the
    audit avoids rescanning the table. For cross-table rules, every row is a candidate.
    """
    (rule,) = (rule for rule in rules.RULES if rule.entity == entity)
    if not isinstance(rule, rules.ValueRule):
        snapshot = warehouse.stage(entity.silver_table, df)
        return snapshot, warehouse.open(snapshot)

    subsets = F.when(F.col("flagged"), F.lit(["all", "flagged"])).otherwise(
        F.lit(["all"])
    )
    routed_df = rule.mark(df, {}).select(
        *df.columns, F.explode(subsets).alias("subset")
    )
    staged = warehouse.stage(entity.silver_table, routed_df, partition_by=["subset"])
    # An empty subset produces no partition directory.
    partitions = warehouse.split(staged, "subset")
    snapshot = partitions.get("all", Snapshot(staged.location, df.schema))
    return snapshot, (
        warehouse.open(partitions["flagged"])
        if "flagged" in partitions
        else df.limit(0)
    )
