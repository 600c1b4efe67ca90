SELECT user_id, count(*) AS view_count, count(*) FILTER (uncovered) AS uncovered_views,
       coalesce(sum(watch_time_m) FILTER (uncovered), 0)::BIGINT AS uncovered_minutes,
       min(date) FILTER (uncovered) AS first_uncovered,
       max(date) FILTER (uncovered) AS last_uncovered
FROM (SELECT *, NOT EXISTS (FROM clean_subscriptions s
                            WHERE s.user_id = v.user_id
                              AND v.date BETWEEN start_date AND coalesce(end_date, v.date))
                AS uncovered
      FROM clean_viewing_logs v WHERE user_id IS NOT NULL AND date IS NOT NULL)
GROUP BY user_id
HAVING bool_or(uncovered)
