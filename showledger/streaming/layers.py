"""Streaming ingestion, cleaning and auditing, using the same operators as the batch jobs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from showledger.functions.dates import audit_timestamp
from showledger.model import ENTITIES, USERS, Entity, Layer
from showledger.operators import ingest, rules
from showledger.operators.cleaning import STANDARD, Layout, clean
from showledger.plans.audit import append_rejected_rows, ensure_audit_table
from showledger.sources.landing import from_landing_table
from showledger.sources.warehouse import Warehouse
from showledger.streaming.runtime import (
    append_batch,
    batch_partition_value,
    for_each_batch,
    write_batch_tables,
)
from showledger.toolkit.checkpoints import scratch_tables
from showledger.toolkit.frames import union_by_name

VALID_FILES_TABLE = "staging.files"
QUARANTINED_FILES_TABLE = "quarantine.files"

_LINEAGE_COLUMNS = ("file_id", "delivery_date")


def staging_table(entity: Entity) -> str:
    return f"staging.{entity.name}"


def ingest_files(
    warehouse: Warehouse, landing_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Stage the records of each valid file as it arrives, and quarantine invalid files.

    Files are validated independently. Staged records are typed and include file ID and delivery date.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_tables(warehouse.spark) as materialize:
            validation_df = materialize(
                ingest.dry_run_validation(from_landing_table(batch_df))
            )
            invalid_df = ingest.filter_invalid_files(validation_df)
            valid_files = from_landing_table(
                batch_df.join(invalid_df, "file_id", "left_anti")
            )
            outputs = {
                VALID_FILES_TABLE: ingest.filter_valid_files(validation_df),
                QUARANTINED_FILES_TABLE: invalid_df,
            }
            for entity in ENTITIES:
                records_df = ingest.typed_records(valid_files, [entity])
                outputs[staging_table(entity)] = records_df.select(
                    *entity.columns, *_LINEAGE_COLUMNS
                )
            write_batch_tables(warehouse, batch_id, outputs)

    return for_each_batch(
        landing_df.filter(ingest.is_entity_file()),
        process_batch,
        warehouse,
        "files",
        every,
    )


def ingest_report(warehouse: Warehouse) -> DataFrame:
    """Count valid files, invalid files and staged rows so far, by delivery date and table."""
    one = F.lit(1)
    export_keys = ["delivery_date", ingest.bronze_table_name()]
    indicator_dfs = [
        warehouse.read(VALID_FILES_TABLE).select(
            *export_keys, one.alias("sound_files")
        ),
        warehouse.read(QUARANTINED_FILES_TABLE).select(
            *export_keys, one.alias("broken_files")
        ),
        *(
            warehouse.read(staging_table(entity)).select(
                "delivery_date",
                F.lit(entity.bronze_table).alias("table_name"),
                one.alias("staged_rows"),
            )
            for entity in ENTITIES
        ),
    ]
    return (
        union_by_name(indicator_dfs)
        .groupBy("delivery_date", "table_name")
        .agg(
            *(
                F.count(c).alias(c)
                for c in ("sound_files", "broken_files", "staged_rows")
            )
        )
    )


def start_silver_stream(
    warehouse: Warehouse,
    entity: Entity,
    bronze_df: DataFrame,
    every: str | None = None,
    layout: Layout = STANDARD,
) -> StreamingQuery:
    """Clean a bronze stream and append it to the silver table with exactly-once semantics.

    The table is created if it does not exist; otherwise its rows and schema are preserved.
    """
    if entity == USERS:
        raise ValueError(
            "Users lose their copies across the whole table; clean them in batch"
        )
    cleaned_df = clean(entity, bronze_df, layout)
    table = entity.silver_table
    warehouse.ensure(table, cleaned_df.schema)
    return for_each_batch(
        cleaned_df, partial(append_batch, warehouse, table), warehouse, table, every
    )


def start_audit_streams(
    warehouse: Warehouse,
    bronze_streams: Layer,
    parent_tables: Layer,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Clean the given bronze streams and append their rule violations to the rejected rows table.

    ``parent_tables`` holds the static silver tables that the rules reference.
    """
    ensure_audit_table(warehouse)

    def start_stream(entity: Entity) -> StreamingQuery:
        query_name = f"audit.{entity.name}"

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            rejected_df = rules.audit(
                {entity: batch_df}, parent_tables, audit_timestamp()
            )
            append_rejected_rows(
                warehouse,
                rejected_df,
                run_id=f"{query_name}-{batch_partition_value(batch_id)}",
            )

        return for_each_batch(
            clean(entity, bronze_streams[entity]),
            process_batch,
            warehouse,
            query_name,
            every,
        )

    return [start_stream(entity) for entity in bronze_streams]
