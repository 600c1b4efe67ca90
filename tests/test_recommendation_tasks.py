from __future__ import annotations

from datetime import date

from showledger.models.recommendations import recommend_titles
from tests.support import sorted_rows, settings
from tests.workload import (
    SMALL_TASK_CONF,
    max_task_input_rows,
    recorded_tasks,
    make_synthetic_views,
)


def test_recommend_titles_bounds_task_input_on_large_table(spark, tmp_path):
    content = spark.range(200).selectExpr(
        "concat('c', id) AS content_id", "string(id % 3) AS genre"
    )
    inputs = make_synthetic_views(spark, 40_000), content, date(2025, 10, 1)
    with settings(spark, SMALL_TASK_CONF), recorded_tasks(spark, tmp_path) as tasks:
        recommended = sorted_rows(recommend_titles(*inputs))
    assert len(recommended) == 500 * 10 and recommended == sorted_rows(
        recommend_titles(*inputs)
    )
    assert max_task_input_rows(tasks) <= 20_000
