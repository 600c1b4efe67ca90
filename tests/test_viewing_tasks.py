from __future__ import annotations

from showledger.operators.viewing import top_next_titles
from tests.support import sorted_rows, settings
from tests.workload import (
    SMALL_TASK_CONF,
    max_task_input_rows,
    recorded_tasks,
    make_synthetic_views,
)


def test_title_transitions_are_counted_with_bounded_task_input(spark, tmp_path):
    views_df = make_synthetic_views(spark, 40_000)
    with settings(spark, SMALL_TASK_CONF), recorded_tasks(spark, tmp_path) as tasks:
        next_titles = sorted_rows(top_next_titles(views_df))
    assert len(next_titles) == 200 * 5 and next_titles == sorted_rows(
        top_next_titles(views_df)
    )
    assert max_task_input_rows(tasks) <= 15_000
