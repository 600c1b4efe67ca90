from __future__ import annotations

import numpy as np
import pytest

from showledger.operators.sketches import QUANTILES
from showledger.queries import estimates
from tests.support import assert_same_table, sorted_rows, run_sql


@pytest.fixture(params=["medium_dataset", "awkward_dataset", "empty_dataset"])
def dataset(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_dashboard_users_match_mart(spark, dataset):
    exact = run_sql(dataset, "SELECT * FROM dashboard_user_counts")
    assert_same_table(estimates.approx_dashboard_users(spark, dataset), exact)


def test_genre_reach_is_within_five_percent(spark, dataset):
    exact_rows = sorted_rows(run_sql(dataset, "SELECT * FROM exact_genre_reach"))
    exact = {(genre, period): viewers for genre, period, viewers in exact_rows}
    estimated = sorted_rows(estimates.approx_genre_reach(spark, dataset))
    assert len(estimated) == len(exact)
    for genre, period, viewers in estimated:
        assert abs(viewers - exact[genre, period]) <= 0.05 * exact[genre, period]


def test_quantile_rank_error_is_within_tolerance(spark, dataset):
    minutes_by_genre_sql = """
        SELECT t.genre, list(watch_time_m) AS minutes
        FROM clean_viewing_logs JOIN title_genres t USING (content_id)
        WHERE watch_time_m >= 0 GROUP BY ALL"""
    exact = {
        genre: np.array(minutes)
        for genre, minutes in sorted_rows(run_sql(dataset, minutes_by_genre_sql))
    }
    estimated = estimates.approx_watch_time_quantiles(spark, dataset).collect()
    assert len(estimated) == len(exact)
    for row in estimated:
        minutes = exact[row.genre]
        assert row.view_count == len(minutes)
        for name, quantile in QUANTILES.items():
            assert row[name] in minutes
            assert np.mean(minutes < row[name]) <= quantile + 0.001
            assert np.mean(minutes <= row[name]) >= quantile - 0.001
