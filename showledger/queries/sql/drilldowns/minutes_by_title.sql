SELECT content_id, coalesce(sum(watch_time_m), 0)::BIGINT AS watch_minutes
FROM clean_viewing_logs FULL JOIN (SELECT DISTINCT content_id FROM clean_content) USING (content_id)
GROUP BY ALL
