"""Load delivered CSV files into the bronze tables.

Files with the same name in one delivery form an *export*: a full snapshot of one table. Loading
follows the write-audit-publish pattern. Each new export is parsed once into its own directory, and
its files are validated against the staged data. A table is only updated to a later export whose
files are all valid.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from showledger.functions.constants import typed_literal
from showledger.functions.dates import audit_timestamp
from showledger.model import ENTITIES, Entity
from showledger.operators import exports, ingest
from showledger.plans import load_logs
from showledger.plans.load_logs import LOG_COLUMN, LoadHistory
from showledger.sources.landing import FILE_COLUMNS, CsvFiles
from showledger.sources.warehouse import Snapshot, Warehouse
from showledger.toolkit.concurrency import map_concurrently, run_concurrently
from showledger.toolkit.frames import union_by_name

# Storage locations for all bronze table data (one directory per export) and for the load logs.
_EXPORTS = "bronze.exports"
_LOG_ENTRIES = "audit.bronze_runs"
_EXPORT_COLUMNS = ("file_name", "delivery_date")


@dataclass(frozen=True)
class StagedExports:
    """Exports that are parsed, written and validated, but not yet published to any table or log."""

    snapshot: Snapshot
    records: DataFrame
    log_entries: Snapshot
    verdicts: exports.ExportValidation

    def rows(
        self, entity: Entity, deliveries: Sequence[date] | None = None
    ) -> DataFrame:
        """Return typed rows, with ``delivery_date``, for some or all valid exports of an entity."""
        deliveries = (
            self.verdicts.loads[entity] if deliveries is None else list(deliveries)
        )
        is_selected = ingest.is_entity_file([entity]) & F.col("delivery_date").isin(
            deliveries
        )
        return self.records.filter(is_selected).select(*entity.columns, "delivery_date")


@dataclass(frozen=True)
class BronzeRun:
    """Result of a bronze load.

    ``outcomes`` has one row per processed or missing export, with its ``status``, ``file_count``
    and ``rows_loaded``, and the table's resulting ``held_delivery`` and ``table_rows``.
    ``failures`` contains the rows that the run appended to the failure log.
    """

    outcomes: DataFrame
    failures: DataFrame


def stage_exports(
    warehouse: Warehouse,
    files: CsvFiles,
    entities: Sequence[Entity] = ENTITIES,
    history: LoadHistory = LoadHistory(),
    run_time: datetime | None = None,
) -> StagedExports:
    """Parse, stage and validate all exports not yet processed in ``history``, in a single pass."""
    files = history.news(files, list(entities))
    current_files = files.only(~history.is_superseded()) if history.holds else files
    snapshot = warehouse.stage(
        _EXPORTS, ingest.typed_records(current_files, entities), _EXPORT_COLUMNS
    )
    records = warehouse.open(snapshot)

    file_results = ingest.diagnose_files(current_files.manifest, records, entities)
    if history.holds:
        superseded = files.listing.filter(history.is_superseded())
        verdict = F.lit(exports.SUPERSEDED).alias("verdict")
        file_results = union_by_name(
            [file_results, superseded.select(*FILE_COLUMNS, "path", "stamp", verdict)]
        )
    is_reported_missing = F.isnull("file_id") & exports.is_in_exports(
        history.reported, F.col("table_name")
    )
    entries = (
        exports.validate_exports(file_results, entities)
        .filter(~is_reported_missing)
        .withColumn("load_timestamp", audit_timestamp(run_time))
        .withColumn(LOG_COLUMN, load_logs.log_name())
    )
    log_entries = warehouse.stage(_LOG_ENTRIES, entries, [LOG_COLUMN])
    validation = exports.ExportValidation.of(warehouse.open(log_entries), entities)
    return StagedExports(snapshot, records, log_entries, validation)


def ensure_bronze_table(warehouse: Warehouse, entity: Entity) -> None:
    """Create a bronze table, or add columns an older schema lacks, like payments' ``user_id``."""
    if not warehouse.exists(entity.bronze_table):
        warehouse.ensure(entity.bronze_table, entity.schema)
        return
    for column in entity.schema:
        warehouse.add_column_if_missing(
            entity.bronze_table, column.name, column.dataType
        )


def build_bronze(
    warehouse: Warehouse,
    files: CsvFiles,
    entities: Sequence[Entity] = ENTITIES,
    run_time: datetime | None = None,
) -> BronzeRun:
    """Fully load each export that has a new or changed file, and log the results.

    Each table ends up with its latest valid export, even if deliveries arrive out of order. A
    missing, invalid or superseded export leaves its table unchanged and does not block the others.
    """
    existing_tables = [
        entity.bronze_table
        for entity in entities
        if warehouse.exists(entity.bronze_table)
    ]
    history = LoadHistory.of(warehouse)
    staged, *_ = run_concurrently(
        warehouse.spark,
        partial(stage_exports, warehouse, files, entities, history, run_time),
        *(
            partial(load_logs.ensure_log, warehouse, log)
            for log in load_logs.LOG_SCHEMAS
        ),
        *(partial(ensure_bronze_table, warehouse, entity) for entity in entities),
    )
    validation = staged.verdicts
    tables_with_skips = {
        table
        for (table, _), row_count in validation.rows_loaded.items()
        if row_count is None
    }
    previous_row_counts = map_concurrently(
        warehouse.spark,
        lambda table: warehouse.read(table).count(),
        tables_with_skips.intersection(existing_tables),
    )

    loaded_entities = [entity for entity in entities if validation.loads[entity]]
    map_concurrently(
        warehouse.spark, partial(_publish_latest, warehouse, staged), loaded_entities
    )
    load_logs.append_to_logs(warehouse, staged.log_entries)

    table = F.col("table_name")
    table_window = Window.partitionBy("table_name").orderBy("delivery_date")
    last_loaded_delivery = F.max(
        F.when(F.isnotnull("rows_loaded"), F.col("delivery_date"))
    ).over(table_window)
    post_load_columns = {
        "held_delivery": F.coalesce(last_loaded_delivery, history.held_delivery(table)),
        "table_rows": F.coalesce(
            F.last("rows_loaded", ignorenulls=True).over(table_window),
            typed_literal(previous_row_counts, "map<string, bigint>")[table],
            F.lit(0),
        ),
    }
    failures = validation.files.filter(F.col(LOG_COLUMN) == load_logs.FAILURE_LOG_TABLE)
    failure_columns = load_logs.LOG_SCHEMAS[load_logs.FAILURE_LOG_TABLE].names
    return BronzeRun(
        validation.outcomes.withColumns(post_load_columns),
        failures.select(*failure_columns),
    )


def _publish_latest(
    warehouse: Warehouse, staged: StagedExports, entity: Entity
) -> None:
    """Publish a table's latest valid export. An empty export has no directory, so one is staged."""
    table = entity.bronze_table
    delivery_date = staged.verdicts.loads[entity][-1]
    schema = warehouse.read(table).schema
    if staged.verdicts.rows_loaded[table, delivery_date] == 0:
        export = warehouse.stage_empty(table, schema)
    else:
        entity_snapshot = warehouse.split(staged.snapshot, "file_name")[
            entity.file_name
        ]
        export = warehouse.split(entity_snapshot, "delivery_date")[
            delivery_date.isoformat()
        ]
    warehouse.publish(table, Snapshot(export.location, schema))


def read_bronze(warehouse: Warehouse) -> dict[Entity, DataFrame]:
    return {entity: warehouse.read(entity.bronze_table) for entity in ENTITIES}
