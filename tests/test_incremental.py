from __future__ import annotations

from pyspark.sql import functions as F

from showledger.model import PAYMENTS, SUBSCRIPTIONS
from showledger.plans import incremental
from showledger.plans.bronze import stage_exports
from showledger.plans.load_logs import LOAD_LOG_TABLE
from showledger.queries.dataset import Dataset
from tests.support import assert_same_table, reopen_warehouse, run_sql


def test_incremental_payment_batches_match_full_rebuild(
    spark, warehouse, awkward_dataset
):
    payments, subscriptions = Dataset(spark, awkward_dataset).silver(
        PAYMENTS, SUBSCRIPTIONS
    )
    is_december_or_undated = (
        F.trunc("payment_date", "month") == "2024-12-01"
    ) | F.isnull("payment_date")
    is_late = is_december_or_undated & (F.col("payment_id") > 150)

    incremental.apply_payment_batch(warehouse, "none", payments.limit(0), subscriptions)
    assert incremental.read_monthly_revenue(warehouse).isEmpty()
    incremental.apply_payment_batch(
        warehouse, "on time", payments.filter(~is_late), subscriptions
    )
    files_before = set(warehouse.read(incremental.MONTHLY_REVENUE_TABLE).inputFiles())

    for instance in (warehouse, reopen_warehouse(warehouse)):
        incremental.apply_payment_batch(
            instance, "late", payments.filter(is_late), subscriptions
        )
        expected = run_sql(awkward_dataset, "SELECT * FROM revenue_mart")
        assert_same_table(incremental.read_monthly_revenue(instance), expected)
        rewritten_files = (
            set(instance.read(incremental.MONTHLY_REVENUE_TABLE).inputFiles())
            - files_before
        )
        partitions = {path.split("/")[-2] for path in rewritten_files}
        assert partitions == {"period=2024-12-01", "period=undated"}


def test_subscription_upserts_are_idempotent_and_order_independent(
    spark, warehouse, awkward_dataset
):
    staged = stage_exports(
        warehouse, Dataset(spark, awkward_dataset).csv_files(), [SUBSCRIPTIONS]
    )
    loads = staged.verdicts.loads[SUBSCRIPTIONS]
    for delivery_date in [*reversed(loads), loads[-1], loads[0]]:
        merged = incremental.upsert_subscriptions(
            warehouse, staged.rows(SUBSCRIPTIONS, [delivery_date])
        )
    assert_same_table(
        merged, run_sql(awkward_dataset, "SELECT * FROM merged_subscriptions")
    )


def test_replay_deliveries_populates_layers_and_load_log(
    spark, warehouse, small_dataset
):
    incremental.replay_deliveries(warehouse, Dataset(spark, small_dataset).csv_files())
    expected = run_sql(
        small_dataset, "SELECT * FROM clean_payments", from_deliveries=True
    )
    assert_same_table(warehouse.read(PAYMENTS.silver_table), expected)
    assert warehouse.read(LOAD_LOG_TABLE).count() == len(
        run_sql(small_dataset, "SELECT * FROM load_log")
    )
