SELECT date_trunc('month', date)::TIMESTAMP AS month, count(DISTINCT user_id) AS viewers,
       count(DISTINCT content_id) AS titles, sum(watch_time_m)::BIGINT AS watch_minutes,
       (sum(watch_time_m) FILTER (completed))::BIGINT AS completed_minutes
FROM clean_viewing_logs GROUP BY ALL
