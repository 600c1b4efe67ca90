"""Build the gold marts and report their control totals."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showledger.model import (
    CONTENT,
    PAYMENTS,
    SUBSCRIPTIONS,
    USERS,
    VIEWING_LOGS,
    Entity,
    Layer,
)
from showledger.operators import marts, reconcile
from showledger.plans.silver import read_silver
from showledger.sources.warehouse import Warehouse
from showledger.toolkit.checkpoints import scratch_tables
from showledger.toolkit.concurrency import run_concurrently
from showledger.toolkit.frames import union_by_name


@dataclass(frozen=True)
class Mart:
    """Definition of a gold table. ``compute`` takes the silver tables in ``inputs`` order."""

    subject: str
    compute: Callable[..., DataFrame]
    inputs: tuple[Entity, ...]

    @property
    def table(self) -> str:
        return f"gold.{self.subject}_metrics"

    def store(
        self, warehouse: Warehouse, silver: Layer, **options: object
    ) -> DataFrame:
        """Compute the mart, overwrite its table and return the stored rows."""
        df = self.compute(*(silver[e] for e in self.inputs), **options)
        return warehouse.replace(self.table, df)


USER_MART = Mart("user", marts.user_metrics, (USERS,))
CONTENT_MART = Mart("content", marts.content_metrics, (VIEWING_LOGS, CONTENT))
REVENUE_MART = Mart("revenue", marts.revenue_metrics, (PAYMENTS, SUBSCRIPTIONS))
DASHBOARD_MART = Mart(
    "dashboard", marts.dashboard_metrics, (USERS, SUBSCRIPTIONS, PAYMENTS, VIEWING_LOGS)
)
MARTS = (USER_MART, CONTENT_MART, REVENUE_MART, DASHBOARD_MART)
CONTROL_TOTALS_TABLE = "audit.control_totals"


def build_gold(warehouse: Warehouse, wide_totals: bool = False) -> DataFrame:
    """Rebuild the four marts from the silver tables, then write and return the control totals.

    With ``wide_totals`` the dashboard's minutes are a ``decimal(38,0)`` instead of a ``bigint``.
    """
    spark = warehouse.spark
    silver = read_silver(warehouse)

    def make_job(mart: Mart, **options: object) -> Callable[[], DataFrame]:
        return partial(mart.store, warehouse, silver, **options)

    with scratch_tables(spark) as materialize:

        def build_billing_marts() -> None:
            # Attributing payments to owners dominates the cost of both marts, so do it once.
            billing = materialize(
                marts.monthly_billing(silver[PAYMENTS], silver[SUBSCRIPTIONS])
            )
            dashboard_job = make_job(
                DASHBOARD_MART, wide_totals=wide_totals, billing=billing
            )
            run_concurrently(
                spark, dashboard_job, make_job(REVENUE_MART, billing=billing)
            )

        run_concurrently(
            spark, build_billing_marts, make_job(USER_MART), make_job(CONTENT_MART)
        )
    return warehouse.replace(CONTROL_TOTALS_TABLE, compute_control_totals(warehouse))


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return one row with revenue and user totals in silver and gold, and each mart's row count.

    Orphan records and duplicate IDs make the layers differ even in normal runs, so a mismatch is
    not a failure.
    """
    gold = {mart: warehouse.read(mart.table) for mart in MARTS}
    row_counts = union_by_name(
        df.select(F.lit(m.subject).alias("subject")) for m, df in gold.items()
    ).agg(
        *(
            F.count_if(F.col("subject") == m.subject).alias(f"{m.subject}_rows")
            for m in MARTS
        )
    )
    return reconcile.combine_totals(
        reconcile.revenue_totals(
            warehouse.read(PAYMENTS.silver_table), gold[REVENUE_MART]
        ),
        reconcile.user_totals(warehouse.read(USERS.silver_table), gold[USER_MART]),
        row_counts,
    )
