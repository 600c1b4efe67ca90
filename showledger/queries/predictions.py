"""Queries that train a model on data before a cutoff date and return its predictions."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from showledger.model import CONTENT, VIEWING_LOGS
from showledger.models import churn, completion, recommendations, segments
from showledger.queries.dataset import Dataset

# By default, the last quarter of 2025 is held out for evaluation.
HOLDOUT_START_DATE = date(2025, 10, 1)


def churn_scores(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict the probability that each current subscriber churns within 90 days."""
    timeline = churn.Timeline(cutoff=holdout_start - timedelta(days=1))
    return churn.score_churn(Dataset(spark, data_dir).silver_layer(), timeline)


def completion_prediction(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict the completion probability of each view in the holdout set."""
    silver = Dataset(spark, data_dir).silver(VIEWING_LOGS, CONTENT)
    return completion.predict_completion(*silver, holdout_start)


def title_recommendations(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Recommend ten unwatched titles for each viewer."""
    silver = Dataset(spark, data_dir).silver(VIEWING_LOGS, CONTENT)
    return recommendations.recommend_titles(*silver, holdout_start)


def viewer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each viewer to one of eight segments based on viewing preferences."""
    return segments.viewer_segments(
        *Dataset(spark, data_dir).silver(VIEWING_LOGS, CONTENT)
    )
