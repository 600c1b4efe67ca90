"""Bronze audit logs: each processed file is recorded in the load, failure or skip log.

The logs are append-only, with one partition per run. Later runs use them to skip unchanged exports
and to look up the delivery currently loaded in each table.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showledger.functions.constants import typed_literal, string_array
from showledger.model import BIGINT, DATE, TEXT, TIMESTAMP, Entity, build_schema
from showledger.operators import exports, ingest
from showledger.plans.audit import RUN_COLUMN, new_run_id
from showledger.sources.landing import FILE_COLUMNS, CsvFiles
from showledger.sources.warehouse import Snapshot, Warehouse
from showledger.toolkit.concurrency import map_concurrently
from showledger.toolkit.frames import union_by_name

LOAD_LOG_TABLE = "audit.bronze_load_log"
FAILURE_LOG_TABLE = "audit.bronze_failure_log"
# Files with no errors of their own, skipped because their export failed or was superseded.
SKIP_LOG_TABLE = "audit.bronze_skip_log"
LOG_COLUMN = "log"

_FILE_FIELDS = {
    "file_id": BIGINT,
    "delivery_date": DATE,
    "table_name": TEXT,
    "file_name": TEXT,
}
_RUN_FIELDS = {"status": TEXT, "load_timestamp": TIMESTAMP, "path": TEXT, "stamp": TEXT}
LOG_SCHEMAS = {
    LOAD_LOG_TABLE: build_schema(
        **_FILE_FIELDS, row_count=BIGINT, checksum=TEXT, **_RUN_FIELDS
    ),
    FAILURE_LOG_TABLE: build_schema(
        **_FILE_FIELDS,
        verdict=TEXT,
        record_number=BIGINT,
        column_name=TEXT,
        bad_value=TEXT,
        **_RUN_FIELDS,
    ),
    SKIP_LOG_TABLE: build_schema(**_FILE_FIELDS, **_RUN_FIELDS),
}


@dataclass(frozen=True)
class LoadHistory:
    """Previously logged exports (``reported``) and each table's current delivery date (``holds``)."""

    reported: frozenset[exports.Export] = frozenset()
    holds: dict[str, date] = field(default_factory=dict)
    seen_files: DataFrame | None = None

    @classmethod
    def of(cls, warehouse: Warehouse) -> LoadHistory:
        """Read the history from the logs, collecting one row per export (five per delivery date)."""
        log_dfs = [warehouse.read(log) for log in LOG_SCHEMAS if warehouse.exists(log)]
        if not log_dfs:
            return cls()
        seen_df = union_by_name(log_dfs)
        succeeded = F.bool_or(F.col("status") == exports.SUCCESS)
        rows = sorted(
            seen_df.groupBy("table_name", "delivery_date").agg(succeeded).collect()
        )
        latest_deliveries = {
            table: day for table, day, was_loaded in rows if was_loaded
        }
        return cls(
            frozenset((table, day) for table, day, _ in rows),
            latest_deliveries,
            seen_df,
        )

    def news(self, files: CsvFiles, entities: list[Entity]) -> CsvFiles:
        """Return all files from new deliveries and from exports with a new or modified file."""
        if self.seen_files is None:
            return files
        unseen_df = files.listing.filter(ingest.is_entity_file(entities)).join(
            self.seen_files, [*FILE_COLUMNS, "stamp"], "left_anti"
        )
        changed_exports = (
            unseen_df.select(ingest.bronze_table_name(), "delivery_date")
            .distinct()
            .collect()
        )
        logged_dates = {day for _, day in self.reported}
        processed_dates = [
            d
            for d in logged_dates
            if all((e.bronze_table, d) in self.reported for e in entities)
        ]
        is_processed = F.array_contains(
            string_array(map(str, processed_dates)), F.col("delivery_date").cast(TEXT)
        )
        return files.only(
            exports.is_in_exports(changed_exports, ingest.bronze_table_name())
            | ~(
                is_processed
                | exports.is_in_exports(self.reported, ingest.bronze_table_name())
            )
        )

    def held_delivery(self, table_name: Column) -> Column:
        dates_by_table = {table: day.isoformat() for table, day in self.holds.items()}
        return typed_literal(dates_by_table, "map<string, date>")[table_name]

    def is_superseded(self) -> Column:
        """Return whether a newer delivery is already loaded in the file's target table."""
        loaded_date = self.held_delivery(ingest.bronze_table_name())
        return (F.col("delivery_date") < loaded_date).eqNullSafe(True)


def log_name() -> Column:
    """Return the target log table for each row of ``validate_exports``."""
    is_ok_or_superseded = F.col("verdict").isin(ingest.VERDICT_OK, exports.SUPERSEDED)
    when_loaded = F.when(F.col("status") == exports.SUCCESS, LOAD_LOG_TABLE)
    return when_loaded.when(is_ok_or_superseded, SKIP_LOG_TABLE).otherwise(
        FAILURE_LOG_TABLE
    )


def ensure_log(warehouse: Warehouse, log: str) -> None:
    warehouse.ensure(log, LOG_SCHEMAS[log], partition_column=RUN_COLUMN)


def append_to_logs(warehouse: Warehouse, entries: Snapshot) -> None:
    """Append a run's entries, partitioned by ``LOG_COLUMN``, to the logs without copying data."""
    run_id = new_run_id()
    partitions = warehouse.split(entries, LOG_COLUMN)

    def append(log: str) -> None:
        log_snapshot = Snapshot(partitions[log].location, LOG_SCHEMAS[log])
        warehouse.publish_partitions(log, RUN_COLUMN, {run_id: log_snapshot})

    map_concurrently(warehouse.spark, append, partitions)
