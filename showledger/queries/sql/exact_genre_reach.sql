SELECT genre, period_name, count(DISTINCT user_id) AS viewers
FROM (SELECT t.genre, user_id,
             unnest([strftime(date, '%Y-%m'), strftime(date, '%Y'), 'all']) AS period_name
      FROM clean_viewing_logs JOIN title_genres t USING (content_id)
      WHERE user_id IS NOT NULL AND date IS NOT NULL)
GROUP BY ALL
