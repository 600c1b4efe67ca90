SELECT content_id, next_content_id, count(DISTINCT user_id) AS user_count
FROM (SELECT *, lead(content_id) OVER (PARTITION BY user_id ORDER BY date, log_id, content_id)
                AS next_content_id
      FROM (SELECT DISTINCT user_id, date, log_id, content_id FROM clean_viewing_logs
            WHERE user_id IS NOT NULL AND date IS NOT NULL AND content_id IS NOT NULL))
WHERE content_id <> next_content_id
GROUP BY ALL
