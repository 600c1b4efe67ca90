SELECT month_start, genre,
       row_number() OVER (PARTITION BY month_start, genre
                          ORDER BY watch_minutes DESC, content_id)::INT AS place,
       content_id, watch_minutes, unique_viewers
FROM (SELECT date_trunc('month', date)::DATE AS month_start, t.genre, content_id,
             coalesce(sum(watch_time_m), 0)::BIGINT AS watch_minutes,
             count(DISTINCT user_id) AS unique_viewers
      FROM clean_viewing_logs JOIN title_genres t USING (content_id)
      WHERE date IS NOT NULL GROUP BY ALL)
QUALIFY place <= 10
