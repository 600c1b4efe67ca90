"""Approximate queries that trade a small, bounded error for far less shuffling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from showledger.model import CONTENT, PAYMENTS, SUBSCRIPTIONS, USERS, VIEWING_LOGS
from showledger.operators import sketches
from showledger.queries.dataset import Dataset
from showledger.sources.warehouse import Warehouse

VIEWER_SKETCHES_TABLE = "gold.genre_viewer_sketches"


def approx_dashboard_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the dashboard's user and subscriber counts by month, country and age group."""
    silver = Dataset(spark, data_dir).silver(USERS, SUBSCRIPTIONS, PAYMENTS)
    return sketches.estimate_dashboard_users(*silver)


def approx_genre_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly, yearly and all-time distinct viewers per genre from stored monthly sketches."""
    silver = Dataset(spark, data_dir).silver(VIEWING_LOGS, CONTENT)
    sketches_df = sketches.build_monthly_viewer_sketches(*silver)
    return sketches.estimate_genre_reach(
        Warehouse.scratch(spark).replace(VIEWER_SKETCHES_TABLE, sketches_df)
    )


def approx_watch_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of minutes per view for each genre."""
    return sketches.watch_time_quantiles(
        *Dataset(spark, data_dir).silver(VIEWING_LOGS, CONTENT)
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts and titles with at least 0.1% of all views (shared logins and popular titles)."""
    (logs_df,) = Dataset(spark, data_dir).silver(VIEWING_LOGS)
    return sketches.find_heavy_hitters(logs_df, ["user_id", "content_id"])
