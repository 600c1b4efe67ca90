SELECT content_id, count(DISTINCT user_id) AS unique_viewers FROM clean_viewing_logs GROUP BY ALL
