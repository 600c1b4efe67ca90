SELECT completion_flag, completed, count(*) AS view_count FROM clean_viewing_logs GROUP BY ALL
