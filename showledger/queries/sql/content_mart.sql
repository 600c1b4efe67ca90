SELECT title.genre, count(DISTINCT user_id) AS unique_viewers,
       sum(watch_time_m)::BIGINT AS total_watch_time
FROM clean_viewing_logs JOIN clean_content title USING (content_id)
GROUP BY ALL
