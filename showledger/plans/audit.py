"""Audit table of rejected rows, partitioned by run and never truncated."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from showledger.operators.rules import AUDIT_SCHEMA
from showledger.sources.warehouse import Snapshot, Warehouse

REJECTED_ROWS_TABLE = "audit.rejected_rows"
RUN_COLUMN = "run_id"


def new_run_id() -> str:
    """Generate a unique run ID that sorts chronologically."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"


def ensure_audit_table(warehouse: Warehouse) -> None:
    warehouse.ensure(REJECTED_ROWS_TABLE, AUDIT_SCHEMA, partition_column=RUN_COLUMN)


def publish_rejected_rows(
    warehouse: Warehouse, snapshot: Snapshot, run_id: str | None = None
) -> None:
    """Publish staged audit rows, creating the table if it does not exist.

    Pass a stable ``run_id`` to make retries idempotent.
    """
    warehouse.publish_partitions(
        REJECTED_ROWS_TABLE, RUN_COLUMN, {run_id or new_run_id(): snapshot}
    )


def append_rejected_rows(
    warehouse: Warehouse, audit_rows: DataFrame, run_id: str | None = None
) -> DataFrame:
    """Append one run's audit rows and return the stored rows."""
    snapshot = warehouse.stage(REJECTED_ROWS_TABLE, audit_rows)
    publish_rejected_rows(warehouse, snapshot, run_id)
    return warehouse.open(snapshot)
