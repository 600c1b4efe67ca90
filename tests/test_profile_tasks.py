from __future__ import annotations

from showledger.model import VIEWING_LOGS
from showledger.operators.profiling import profile_columns
from tests.support import sorted_rows, settings
from tests.workload import (
    SMALL_TASK_CONF,
    max_task_input_rows,
    recorded_tasks,
    make_synthetic_views,
)


def test_profiling_large_table_bounds_task_input_and_preserves_session_conf(
    spark, tmp_path
):
    views = make_synthetic_views(spark, 40_000)
    with settings(spark, SMALL_TASK_CONF), recorded_tasks(spark, tmp_path) as tasks:
        conf_before = spark.conf.getAll
        profile = sorted_rows(profile_columns({VIEWING_LOGS: views}))
        assert spark.conf.getAll == conf_before
    assert [row[1:] for row in profile] == [
        ("content_id", 40_000, 0, 200, "c0", "c99"),
        ("date", 40_000, 0, 97, "2025-01-01", "2025-04-07"),
        ("log_id", 40_000, 0, 40_000, "0", "39999"),
        ("user_id", 40_000, 0, 500, "u0", "u99"),
    ]
    assert max_task_input_rows(tasks) <= 15_000
