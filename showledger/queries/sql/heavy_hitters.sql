SELECT key_name, key_value, count(*) AS approx_views,
       sum(count(*)) OVER (PARTITION BY key_name)::BIGINT AS total_views
FROM (SELECT 'user_id' AS key_name, user_id AS key_value FROM clean_viewing_logs
      UNION ALL SELECT 'content_id', content_id FROM clean_viewing_logs)
WHERE key_value IS NOT NULL
GROUP BY key_name, key_value
QUALIFY approx_views * 1000 >= total_views
