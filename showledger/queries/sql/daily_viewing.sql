SELECT date AS view_date, count(*) AS view_count,
       coalesce(sum(watch_time_m), 0)::BIGINT AS watch_minutes,
       count(*) FILTER (completed) AS completed_views
FROM (SELECT DISTINCT * FROM clean_viewing_logs WHERE date IS NOT NULL)
GROUP BY date
