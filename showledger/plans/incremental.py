"""Incrementally maintained tables. Applying a batch is idempotent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showledger.model import DATE, SUBSCRIPTIONS, column_types, build_schema
from showledger.operators import history, marts
from showledger.plans.audit import REJECTED_ROWS_TABLE, RUN_COLUMN, ensure_audit_table
from showledger.plans.bronze import StagedExports, build_bronze, read_bronze
from showledger.plans.silver import build_silver
from showledger.sources.landing import CsvFiles
from showledger.sources.warehouse import Warehouse

CURRENT_SUBSCRIPTIONS_TABLE = "history.subscriptions"
SUBSCRIPTION_VERSIONS_TABLE = "history.subscription_versions"
REVENUE_LEDGER_TABLE = "incremental.revenue_ledger"
MONTHLY_REVENUE_TABLE = "incremental.revenue_metrics"

_DELIVERY_RUN_PREFIX = "delivery-"


def upsert_subscriptions(warehouse: Warehouse, export: DataFrame) -> DataFrame:
    """Upsert an export, with its ``delivery_date``, into the table of all known subscriptions."""
    merged = history.merge_subscriptions(read_current_subscriptions(warehouse), export)
    return warehouse.replace(CURRENT_SUBSCRIPTIONS_TABLE, merged)


def read_current_subscriptions(warehouse: Warehouse) -> DataFrame:
    """Read the table maintained by ``upsert_subscriptions``, creating an empty one if needed."""
    schema = build_schema(
        **column_types([SUBSCRIPTIONS]), first_delivery=DATE, last_delivery=DATE
    )
    warehouse.ensure(CURRENT_SUBSCRIPTIONS_TABLE, schema)
    return warehouse.read(CURRENT_SUBSCRIPTIONS_TABLE)


def write_subscription_versions(
    warehouse: Warehouse, staged: StagedExports
) -> DataFrame:
    """Overwrite the table of subscription versions and their validity periods (SCD Type 2)."""
    versions = history.version_history(
        SUBSCRIPTIONS, staged.rows(SUBSCRIPTIONS), staged.verdicts.loads[SUBSCRIPTIONS]
    )
    return warehouse.replace(SUBSCRIPTION_VERSIONS_TABLE, versions)


def replay_deliveries(warehouse: Warehouse, files: CsvFiles) -> DataFrame:
    """Load and clean deliveries in date order, and return all audit rows with their ``run_date``.

    A table whose export is missing or invalid retains its rows, which are then audited again.
    """
    ensure_audit_table(warehouse)
    for (delivery_date,) in sorted(
        files.listing.select("delivery_date").distinct().collect()
    ):
        build_bronze(warehouse, files.only(F.col("delivery_date") == delivery_date))
        build_silver(
            warehouse,
            read_bronze(warehouse),
            run_id=f"{_DELIVERY_RUN_PREFIX}{delivery_date}",
        )
    run_id = F.col(RUN_COLUMN)
    return (
        warehouse.read(REJECTED_ROWS_TABLE)
        .filter(run_id.startswith(_DELIVERY_RUN_PREFIX))
        .withColumn(
            "run_date", F.replace(run_id, F.lit(_DELIVERY_RUN_PREFIX)).try_cast("date")
        )
    )


def apply_payment_batch(
    warehouse: Warehouse, batch_id: str, payments: DataFrame, subscriptions: DataFrame
) -> None:
    """Apply a batch of silver payments to the revenue mart, overwriting only the affected months.

    Distinct payer counts are not additive, so a ledger stores each batch's revenue per month and
    payer. The ledger is sorted by month so that the scan can skip unaffected months.
    """
    owners = marts.count_by_columns(subscriptions, "subscription_id", "user_id")
    entries = (
        marts.owner_revenue(marts.monthly_charges(payments), owners)
        .groupBy("month", "user_id")
        .agg(F.sum("revenue").alias("revenue"))
        .withColumn("period", _month_partition_value())
        .sortWithinPartitions("period")
    )
    staged_entries = warehouse.stage(REVENUE_LEDGER_TABLE, entries)
    warehouse.publish_partitions(
        REVENUE_LEDGER_TABLE, "batch", {batch_id: staged_entries}
    )

    # Safe to collect: there is only one value per calendar month.
    affected_periods = [
        row.period
        for row in warehouse.open(staged_entries).select("period").distinct().collect()
    ]
    ledger = warehouse.read(REVENUE_LEDGER_TABLE).filter(
        F.col("period").isin(affected_periods)
    )
    revenue = marts.revenue_per_month(ledger)
    warehouse.ensure(MONTHLY_REVENUE_TABLE, revenue.schema, partition_column="period")
    if affected_periods:
        by_period = revenue.withColumn("period", _month_partition_value()).repartition(
            len(affected_periods), "period"
        )
        staged = warehouse.stage(
            MONTHLY_REVENUE_TABLE, by_period, partition_by=["period"]
        )
        warehouse.publish_partitions(
            MONTHLY_REVENUE_TABLE, "period", warehouse.split(staged, "period")
        )


def read_monthly_revenue(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(MONTHLY_REVENUE_TABLE).drop("period")


def _month_partition_value() -> Column:
    """Return the partition value for ``month``, or ``undated`` if it is null."""
    return F.coalesce(F.col("month").cast("date").cast("string"), F.lit("undated"))
