SELECT content_id, duration_min, count(log_id) AS view_count,
       count(*) FILTER (completed) AS completed_views,
       count(*) FILTER (NOT completed) AS abandoned_views,
       count(*) FILTER (completed) / nullif(count(completed), 0) AS completion_rate,
       avg(watch_time_m) FILTER (watch_time_m >= 0) / duration_min AS watched_share
FROM (SELECT content_id, max(duration_min) FILTER (duration_min > 0) AS duration_min
      FROM clean_content GROUP BY content_id)
LEFT JOIN clean_viewing_logs USING (content_id)
GROUP BY content_id, duration_min
