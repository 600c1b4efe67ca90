"""Roll up file validation results to exports, which are loaded all-or-nothing."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showledger.functions.constants import string_array
from showledger.model import ENTITIES, Entity
from showledger.operators.ingest import VERDICT_OK, bronze_table_name

SUCCESS = "success"
FAILED = "failed"
MISSING = "missing"
SUPERSEDED = "superseded"

# Identifies an export by bronze table name and delivery date.
Export = tuple[str, date]


@dataclass(frozen=True)
class ExportValidation:
    """Validation results that determine which exports can be loaded.

    ``files`` is the materialized output of ``validate_exports``. ``outcomes`` has one row per
    export with its ``status``, ``file_count`` and ``rows_loaded``. ``loads`` lists each entity's
    successful delivery dates in order, and ``rows_loaded`` maps each export to that column's value.
    """

    files: DataFrame
    outcomes: DataFrame
    loads: dict[Entity, list[date]]
    rows_loaded: dict[Export, int | None]

    @classmethod
    def of(cls, files: DataFrame, entities: Sequence[Entity]) -> ExportValidation:
        """Build from validated files, collecting only the outcomes (five rows per delivery)."""
        outcomes = files.filter("is_first").select(
            "delivery_date", "table_name", "status", "file_count", "rows_loaded"
        )
        rows_loaded = {
            (row.table_name, row.delivery_date): row.rows_loaded
            for row in outcomes.collect()
        }
        valid_exports = sorted(
            export for export, count in rows_loaded.items() if count is not None
        )
        load_dates = {
            e: [day for table, day in valid_exports if table == e.bronze_table]
            for e in entities
        }
        return cls(files, outcomes, load_dates, rows_loaded)


def is_in_exports(exports: Iterable[Export], table_name: Column) -> Column:
    export_key = F.concat_ws("/", table_name, F.col("delivery_date").cast("string"))
    return F.array_contains(
        string_array(f"{table}/{day}" for table, day in exports), export_key
    )


def validate_exports(
    validated_files: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Add the export-level ``status``, ``file_count`` and ``rows_loaded`` to the entities' files.

    An export absent from a delivery gets a placeholder row with no file and the verdict
    ``missing``. ``is_first`` marks exactly one row per export.
    """
    export_keys = ["delivery_date", "table_name"]
    verdict = F.col("verdict")
    table_names = F.explode(
        string_array(entity.bronze_table for entity in entities)
    ).alias("table_name")
    file_struct = F.struct(
        *(name for name in validated_files.columns if name not in export_keys)
    )
    ordered_window = Window.partitionBy(*export_keys).orderBy(
        F.asc_nulls_last("file_id")
    )
    export_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    status = (
        F.when(F.count("file_id").over(export_window) == 0, MISSING)
        .when(F.bool_or(verdict == SUPERSEDED).over(export_window), SUPERSEDED)
        .when(F.bool_or(verdict != VERDICT_OK).over(export_window), FAILED)
        .otherwise(SUCCESS)
    )
    return (
        validated_files.select("*", table_names)
        .select(
            *export_keys,
            F.when(bronze_table_name() == F.col("table_name"), file_struct).alias(
                "file"
            ),
        )
        .select(*export_keys, "file.*")
        .withColumns(
            {
                "verdict": F.coalesce(verdict, F.lit(MISSING)),
                "row_count": F.col("record_count"),
                "status": status,
                "file_count": F.count("file_id").over(export_window),
                "rows_loaded": F.when(
                    status == SUCCESS, F.sum("record_count").over(export_window)
                ),
                "is_first": F.row_number().over(ordered_window) == 1,
            }
        )
        .filter(F.col("is_first") | F.isnotnull("file_id"))
    )
