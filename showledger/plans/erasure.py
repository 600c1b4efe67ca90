"""Erase accounts from the bronze, silver and gold tables and the rejected rows audit table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showledger.model import (
    PAYMENTS,
    SUBSCRIPTIONS,
    TEXT,
    USERS,
    VIEWING_LOGS,
    Entity,
    build_schema,
)
from showledger.operators.rules import AUDIT_SCHEMA
from showledger.plans.audit import REJECTED_ROWS_TABLE, RUN_COLUMN
from showledger.plans.gold import build_gold
from showledger.sources.warehouse import Snapshot, Warehouse
from showledger.toolkit.checkpoints import scratch_tables
from showledger.toolkit.concurrency import map_concurrently
from showledger.toolkit.frames import filter_not_null, union_by_name
from showledger.toolkit.skew import lookup_join


def erase_accounts(
    warehouse: Warehouse, accounts: DataFrame, wide_totals: bool = False
) -> list[str]:
    """Delete all rows for the given accounts (``user_id``) and their subscriptions' payments.

    Payments they made for another account's subscription are retained with a null payer. The
    operation is idempotent, and rerunning it completes an interrupted run. Replaced directories
    written by this ``warehouse`` instance are deleted. Those written by earlier processes are
    returned, and still contain the erased data until they are removed.
    """
    # Publish subscriptions last, because a retry needs them to find the payments.
    entities = (USERS, VIEWING_LOGS, PAYMENTS, SUBSCRIPTIONS)
    entity_by_table = {
        table: e for e in entities for table in (e.silver_table, e.bronze_table)
    }
    with scratch_tables(warehouse.spark) as materialize:
        accounts = materialize(
            filter_not_null(accounts, "user_id").select("user_id").distinct()
        )
        owners = union_by_name(
            warehouse.read(t)
            for t, entity in entity_by_table.items()
            if entity == SUBSCRIPTIONS
        )
        owned_subscriptions = lookup_join(owners, accounts, "user_id", "left_semi")
        subscription_ids = materialize(
            owned_subscriptions.select("subscription_id").distinct()
        )

        def stage_retained_rows(table: str) -> Snapshot:
            retained = _exclude_erased_rows(
                entity_by_table[table],
                warehouse.read(table),
                accounts,
                subscription_ids,
            )
            return warehouse.stage(table, retained)

        staged = map_concurrently(warehouse.spark, stage_retained_rows, entity_by_table)
        _erase_audit_rows(warehouse, accounts, subscription_ids)
        for table, snapshot in staged.items():
            warehouse.publish(table, snapshot)
    build_gold(warehouse, wide_totals)
    return warehouse.discard_replaced()


def _exclude_erased_rows(
    entity: Entity, df: DataFrame, accounts: DataFrame, subscription_ids: DataFrame
) -> DataFrame:
    if entity != PAYMENTS:
        return lookup_join(df, accounts, "user_id", "left_anti")
    if "user_id" in df.columns:
        flagged = lookup_join(
            df, accounts.withColumn("_erased", F.lit(True)), "user_id", "left"
        )
        redacted_payer = F.when(F.isnull("_erased"), F.col("user_id"))
        df = flagged.withColumn("user_id", redacted_payer).drop("_erased")
    return lookup_join(df, subscription_ids, "subscription_id", "left_anti")


def _erase_audit_rows(
    warehouse: Warehouse, accounts: DataFrame, subscription_ids: DataFrame
) -> None:
    """Rewrite each run's partition, dropping audit rows whose JSON payload is an erased record."""
    audit_rows = warehouse.read(REJECTED_ROWS_TABLE)
    payload = F.from_json("row_data", build_schema(user_id=TEXT, subscription_id=TEXT))
    is_payment = F.col("table_name") == PAYMENTS.silver_table
    join_keys = {
        "user_id": F.when(~is_payment, payload["user_id"]),
        "subscription_id": F.when(
            is_payment, payload["subscription_id"].try_cast("bigint")
        ),
    }
    retained = lookup_join(
        audit_rows.withColumns(join_keys), accounts, "user_id", "left_anti"
    )
    retained = lookup_join(
        retained, subscription_ids, "subscription_id", "left_anti"
    ).drop(*join_keys)

    if run_ids := [
        run_id for (run_id,) in audit_rows.select(RUN_COLUMN).distinct().collect()
    ]:
        empty_partitions = dict.fromkeys(
            run_ids, warehouse.stage_empty(REJECTED_ROWS_TABLE, AUDIT_SCHEMA)
        )
        partitions = warehouse.split(
            warehouse.stage(REJECTED_ROWS_TABLE, retained, [RUN_COLUMN]), RUN_COLUMN
        )
        warehouse.publish_partitions(
            REJECTED_ROWS_TABLE, RUN_COLUMN, empty_partitions | partitions
        )
