"""Track changes between deliveries in loads, ids, subscription versions and audit findings.

``exports`` is a DataFrame of typed rows with their ``delivery_date``. ``load_dates`` lists the
dates on which that table was loaded, in order; it is needed because an empty export has no rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showledger.functions.constants import string_array
from showledger.model import SUBSCRIPTIONS, Entity
from showledger.operators.rules import extract_rejected_row_id
from showledger.toolkit.frames import filter_not_null, union_by_name

# Tie-breakers for duplicate subscription records within an export; the highest record is kept.
SUBSCRIPTION_PRECEDENCE = ("start_date", "end_date", "user_id", "plan", "status")


def load_changes(load_log: DataFrame) -> DataFrame:
    """Compare each load with its table's previous one to detect resends and row count drops.

    An export's fingerprint is the sum of its file checksums, split into two halves to avoid
    overflow. It is order-independent, counts duplicate files and avoids collecting a file list. If
    a persisted log has an export under multiple ``run_id`` values, only the latest is used.
    """
    if "run_id" in load_log.columns:
        latest_run_id = F.max("run_id").over(
            Window.partitionBy("table_name", "delivery_date")
        )
        load_log = load_log.withColumn("latest", latest_run_id).filter(
            "run_id = latest"
        )
    checksum_halves = [
        F.conv(F.substring("checksum", start, 16), 16, 10) for start in (1, 17)
    ]
    fingerprint = F.struct(
        F.count("*"), *(F.sum(half.cast("decimal(28,0)")) for half in checksum_halves)
    )
    table_window = Window.partitionBy("table_name").orderBy("delivery_date")
    return (
        load_log.groupBy("table_name", "delivery_date")
        .agg(
            F.count("*").alias("file_count"),
            F.sum("row_count").alias("row_count"),
            fingerprint.alias("fingerprint"),
        )
        .withColumns(
            {
                "previous_date": F.lag("delivery_date").over(table_window),
                "row_change": F.col("row_count")
                - F.lag("row_count").over(table_window),
                "is_unchanged": F.col("fingerprint")
                == F.lag("fingerprint").over(table_window),
            }
        )
        .drop("fingerprint")
    )


def snapshot_changes(
    exports: Mapping[Entity, DataFrame], load_dates: Mapping[Entity, Sequence[date]]
) -> DataFrame:
    """Count the ids added, removed, changed and unchanged between consecutive loads of each table.

    An id is unchanged if it has the same set of distinct rows in both loads.
    """
    changes = []
    for entity, df in exports.items():
        table_name = F.lit(entity.bronze_table).alias("table_name")
        dates = _load_dates_array(load_dates[entity])
        load_numbers = F.col("held")
        load_number = F.col("load")
        in_current = F.array_contains(load_numbers, load_number)
        in_previous = F.array_contains(load_numbers, load_number - 1)
        changes.append(
            _distinct_row_versions(entity, df, load_dates[entity])
            .select(
                "*",
                F.explode(
                    F.array_union(load_numbers, _next_load_numbers(load_numbers))
                ).alias("load"),
            )
            .filter(load_number < len(load_dates[entity]))
            .groupBy(entity.id_column, "load")
            .agg(
                F.when(~F.bool_or(in_previous), "added")
                .when(~F.bool_or(in_current), "removed")
                .when(F.bool_or(in_current != in_previous), "changed")
                .otherwise("unchanged")
                .alias("change")
            )
            .select(
                table_name, F.get(dates, load_number).alias("delivery_date"), "change"
            )
        )
        date_spine = F.explode(dates).alias("delivery_date")
        changes.append(
            df.sparkSession.range(1, numPartitions=1).select(table_name, date_spine)
        )
    change_types = ("added", "removed", "changed", "unchanged")
    return (
        union_by_name(changes)
        .groupBy("table_name", "delivery_date")
        .agg(
            *(
                F.count_if(F.col("change") == change_type).alias(change_type)
                for change_type in change_types
            )
        )
    )


def version_history(
    entity: Entity, exports: DataFrame, load_dates: Sequence[date]
) -> DataFrame:
    """Build an SCD Type 2 history with one record per distinct row and span of consecutive loads.

    ``valid_from`` is the first load date of the span. ``valid_to`` is the date of the first load
    that no longer contains the row, or null while it is current.
    """
    load_numbers = F.col("held")
    dates = _load_dates_array(load_dates)
    validity_intervals = F.arrays_zip(
        F.sort_array(
            F.array_except(load_numbers, _next_load_numbers(load_numbers))
        ).alias("first"),
        F.sort_array(
            F.array_except(_next_load_numbers(load_numbers), load_numbers)
        ).alias("after_last"),
    )
    return (
        _distinct_row_versions(entity, exports, load_dates)
        .select(*entity.columns, F.inline(validity_intervals))
        .select(
            *entity.columns,
            F.get(dates, F.col("first")).alias("valid_from"),
            F.get(dates, F.col("after_last")).alias("valid_to"),
        )
    )


def merge_subscriptions(current: DataFrame, export: DataFrame) -> DataFrame:
    """Upsert ``export`` into ``current``, keeping the latest delivered record per subscription.

    The merge uses only min and max aggregates, so it is order-independent and idempotent.
    """
    delivery_date = F.col("delivery_date")
    incoming = filter_not_null(export, "subscription_id").select(
        *SUBSCRIPTIONS.columns,
        delivery_date.alias("first_delivery"),
        delivery_date.alias("last_delivery"),
    )
    return (
        current.unionByName(incoming)
        .groupBy("subscription_id")
        .agg(
            F.min("first_delivery").alias("first_delivery"),
            F.max(F.struct("last_delivery", *SUBSCRIPTION_PRECEDENCE)).alias("winner"),
        )
        .select("subscription_id", "first_delivery", "winner.*")
        .select(*incoming.columns)
    )


def rejection_history(audit_rows: DataFrame, last_run_date: date | None) -> DataFrame:
    """Summarize audit rows by rule and rejected id. Each input row must have a ``run_date``."""
    return (
        audit_rows.groupBy("rule_name", extract_rejected_row_id())
        .agg(
            F.min("run_date").alias("first_flagged"),
            F.max("run_date").alias("last_flagged"),
            F.count_distinct("run_date").alias("flagged_runs"),
            F.count("*").alias("audit_rows"),
        )
        .withColumn("is_open", F.col("last_flagged") == F.lit(last_run_date))
    )


def _load_dates_array(load_dates: Sequence[date]) -> Column:
    return string_array(day.isoformat() for day in load_dates).cast("array<date>")


def _next_load_numbers(load_numbers: Column) -> Column:
    return F.transform(load_numbers, lambda number: number + 1)


def _distinct_row_versions(
    entity: Entity, exports: DataFrame, load_dates: Sequence[date]
) -> DataFrame:
    """Return distinct rows with a non-null id and the load numbers they appear in (``held``)."""
    load_number = (
        F.array_position(_load_dates_array(load_dates), F.col("delivery_date")) - 1
    ).cast("int")
    return (
        filter_not_null(exports, entity.id_column)
        .groupBy(*entity.columns)
        .agg(F.collect_set(load_number).alias("held"))
    )
