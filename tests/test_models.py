"""Tests that models beat simple baselines on holdout data, avoid leakage and score every row."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date

import pandas as pd
import pytest
from pyspark.sql import functions as F

from showledger.model import CONTENT, PAYMENTS, SUBSCRIPTIONS, USERS, VIEWING_LOGS
from showledger.models import churn, completion, recommendations, segments
from showledger.queries import predictions
from showledger.queries.dataset import Dataset
from showledger.queries.predictions import HOLDOUT_START_DATE
from tests.support import assert_same_rows, make_df, run_sql

CATALOG_VIEWS_SQL = """
    SELECT user_id, content_id, t.genre, date, log_id, watch_time_m FROM clean_viewing_logs
    JOIN (SELECT content_id, min(genre) AS genre FROM clean_content GROUP BY ALL) t
    USING (content_id) WHERE user_id IS NOT NULL"""


@pytest.fixture(params=["awkward_dataset", "empty_dataset"])
def unusual_dataset(request, large_tables) -> str:
    return request.getfixturevalue(request.param)


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    concordant_pairs = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return concordant_pairs / (positives * negatives)


def test_churn_scores_meet_auc_and_calibration_thresholds(spark, medium_dataset):
    scored = predictions.churn_scores(spark, medium_dataset).toPandas()
    assert area_under_curve(scored.churn_score, scored.churned) >= 0.6
    assert scored.churn_score.mean() == pytest.approx(scored.churned.mean(), abs=0.05)


def test_every_subscriber_at_the_cutoff_gets_a_churn_score(spark, unusual_dataset):
    scored = predictions.churn_scores(spark, unusual_dataset)
    expected_sql = """
        SELECT user_id, NOT bool_or(DATE '2025-12-29' BETWEEN start_date AND last_day) AS churned
        FROM (SELECT *, coalesce(end_date, 'infinity') AS last_day FROM clean_subscriptions)
        WHERE user_id IS NOT NULL
        GROUP BY user_id HAVING bool_or(DATE '2025-09-30' BETWEEN start_date AND last_day)"""
    assert_same_rows(scored.drop("churn_score"), run_sql(unusual_dataset, expected_sql))
    assert all(0 <= row.churn_score <= 1 for row in scored.collect())


def test_churn_scores_do_not_leak_post_cutoff_data(spark, small_dataset):
    timeline = churn.Timeline(HOLDOUT_START_DATE)
    silver = Dataset(spark, small_dataset).silver_layer()
    date_columns = {
        USERS: "signup_date",
        SUBSCRIPTIONS: "start_date",
        PAYMENTS: "payment_date",
        VIEWING_LOGS: "date",
    }
    as_of_cutoff = {
        e: silver[e].where(F.col(column) <= timeline.cutoff)
        for e, column in date_columns.items()
    }
    known_end_date = F.when(F.col("end_date") <= timeline.cutoff, F.col("end_date"))
    as_of_cutoff[SUBSCRIPTIONS] = (
        as_of_cutoff[SUBSCRIPTIONS]
        .withColumn("end_date", known_end_date)
        .drop("status")
    )
    assert_same_rows(
        *(
            churn.score_churn(s, timeline).drop("churned")
            for s in (silver, as_of_cutoff)
        )
    )


def test_completion_predictions_meet_auc_threshold(spark, medium_dataset):
    views = predictions.completion_prediction(spark, medium_dataset).dropna(
        subset="completed"
    )
    views = views.toPandas()
    assert area_under_curve(views.probability, views.completed) >= 0.88


def test_every_view_outside_training_set_gets_a_probability(spark, unusual_dataset):
    views = predictions.completion_prediction(spark, unusual_dataset)
    expected_sql = """
        SELECT log_id, user_id, content_id, completed FROM clean_viewing_logs
        WHERE date IS NULL OR date >= '2025-10-01' OR completed IS NULL"""
    assert_same_rows(views.drop("probability"), run_sql(unusual_dataset, expected_sql))
    assert all(0 <= row.probability <= 1 for row in views.collect())


def test_completion_predictions_do_not_leak_holdout_labels(spark, small_dataset):
    logs, content = Dataset(spark, small_dataset).silver(VIEWING_LOGS, CONTENT)
    label = F.when(logs.date < HOLDOUT_START_DATE, logs.completed).otherwise(
        ~logs.completed
    )
    flipped_logs = logs.withColumn("completed", label)
    results = [
        completion.predict_completion(df, content, HOLDOUT_START_DATE)
        for df in (logs, flipped_logs)
    ]
    assert_same_rows(*(result.drop("completed") for result in results))


def get_viewing_histories(dataset: str, date_operator: str) -> dict[str, list[tuple]]:
    """Return each user's (title, genre) pairs in viewing order."""
    views = run_sql(
        dataset,
        f"{CATALOG_VIEWS_SQL} AND date {date_operator} '2025-10-01' ORDER BY 4, 5, 2",
    )
    views_by_user = defaultdict(list)
    for view in views.to_pylist():
        views_by_user[view["user_id"]].append((view["content_id"], view["genre"]))
    return views_by_user


def test_recommendations_beat_popularity_baseline(spark, medium_dataset):
    train_titles, holdout_titles = (
        {user: {title for title, _ in views} for user, views in histories.items()}
        for histories in (
            get_viewing_histories(medium_dataset, "<"),
            get_viewing_histories(medium_dataset, ">="),
        )
    )
    viewer_counts = Counter(
        title for titles in train_titles.values() for title in titles
    )
    popular_titles = sorted(
        viewer_counts, key=lambda title: (-viewer_counts[title], title)
    )
    baseline_hits = sum(
        not holdout_titles.get(user, set()).isdisjoint(
            [t for t in popular_titles if t not in titles][:10]
        )
        for user, titles in train_titles.items()
    )
    recommended = predictions.title_recommendations(spark, medium_dataset).collect()
    users_with_hits = {
        row.user_id
        for row in recommended
        if row.content_id in holdout_titles.get(row.user_id, ())
    }
    assert len(users_with_hits) > 1.1 * baseline_hits


def test_recommendations_match_brute_force_top_k(spark, unusual_dataset, monkeypatch):
    histories = get_viewing_histories(unusual_dataset, "<")
    viewer_counts = Counter(
        title for views in histories.values() for title in set(views)
    )
    transitions = Counter(
        pair for views in histories.values() for pair in set(zip(views, views[1:]))
    )

    def score_title(views: list[tuple], title: tuple) -> float:
        genre_affinity = sum(genre == title[1] for _, genre in set(views)) / len(
            set(views)
        )
        genre_total = sum(
            count for (_, genre), count in viewer_counts.items() if genre == title[1]
        )
        sequel_score = transitions[views[-1], title] / (
            viewer_counts[views[-1]] + recommendations.SEQUEL_SMOOTHING
        )
        return max(
            genre_affinity * (viewer_counts[title] / genre_total),
            recommendations.POPULARITY_WEIGHT
            * (viewer_counts[title] / viewer_counts.total()),
            sequel_score if sequel_score >= recommendations.SEQUEL_SHARE else 0,
        )

    expected = []
    for user, views in histories.items():
        ranked = sorted(
            (-score_title(views, title), title[0])
            for title in viewer_counts
            if title not in views
        )
        expected += [
            (user, rank, title, -neg_score)
            for rank, (neg_score, title) in enumerate(ranked[:10], 1)
        ]
    monkeypatch.setattr(recommendations, "_RANKS_PER_RUN", 7)
    assert_same_rows(
        predictions.title_recommendations(spark, unusual_dataset), expected
    )


def test_segments_explain_variance_in_genre_preferences(spark, medium_dataset):
    views = run_sql(
        medium_dataset, f"{CATALOG_VIEWS_SQL} AND watch_time_m > 0"
    ).to_pandas()
    minutes = views.pivot_table(
        "watch_time_m", "user_id", "genre", aggfunc="sum", fill_value=0
    )
    profiles = minutes.div(minutes.sum(axis=1), axis=0)
    assignments = (
        predictions.viewer_segments(spark, medium_dataset)
        .toPandas()
        .set_index("user_id")
    )
    residuals = profiles - profiles.groupby(assignments.segment).transform("mean")
    assert (residuals**2).sum().sum() <= 0.6 * (
        (profiles - profiles.mean()) ** 2
    ).sum().sum()


def test_every_viewer_gets_a_segment(spark, unusual_dataset):
    assignments = predictions.viewer_segments(spark, unusual_dataset)
    expected_sql = f"""
        SELECT user_id, sum(watch_time_m)::BIGINT FROM ({CATALOG_VIEWS_SQL})
        WHERE watch_time_m > 0 AND genre IS NOT NULL GROUP BY ALL"""
    assert_same_rows(
        assignments.drop("segment"), run_sql(unusual_dataset, expected_sql)
    )
    assert all(row.segment in range(8) for row in assignments.collect())


def test_each_genre_maps_to_a_distinct_feature_dimension(spark):
    df = spark.range(200).selectExpr(
        *(f"string(id) AS {name}" for name in ("user_id", "content_id", "genre")),
        "5 AS watch_time_m",
    )
    profiles = segments.genre_profiles(df, df).collect()
    assert len({profile.shares for profile in profiles}) == 200


def test_rare_plans_get_distinct_churn_scores(spark, empty_dataset):
    plans = [
        *(f"common {n % 4}" for n in range(400)),
        *["rare and left"] * 30,
        *["rare"] * 30,
    ]
    subscription_rows = [
        (
            n,
            f"u{n}",
            plan,
            date(2025, 6, 1),
            date(2025, 8, 1) if churned else None,
            None,
        )
        for n, plan in enumerate(plans)
        for churned in [
            n % 10 > 0 if "left" in plan else n % 5 == 0 and "common" in plan
        ]
    ]
    subscriptions = make_df(spark, SUBSCRIPTIONS.schema, subscription_rows)
    silver = Dataset(spark, empty_dataset).silver_layer() | {
        SUBSCRIPTIONS: subscriptions
    }
    scored = churn.score_churn(silver, churn.Timeline(HOLDOUT_START_DATE)).join(
        subscriptions, "user_id"
    )
    scores = dict(scored.select("plan", "churn_score").collect())
    assert scores["rare"] < scores["common 0"] < scores["rare and left"]


@pytest.mark.parametrize(
    "model", [completion.predict_completion, recommendations.recommend_titles]
)
def test_model_scans_viewing_logs_at_most_twice(
    spark, awkward_dataset, large_tables, model
):
    logs, content = Dataset(spark, awkward_dataset).silver(VIEWING_LOGS, CONTENT)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    assert model(
        logs.mapInArrow(count_rows, logs.schema), content, HOLDOUT_START_DATE
    ).collect()
    assert 0 < rows_read.value <= 2 * logs.count()
