-- Forms every combination, which the Spark job avoids.
SELECT month, country, age_group,
       count(DISTINCT user_id) AS total_users,
       count(DISTINCT user_id) FILTER (subscription_id IS NOT NULL) AS paying_users,
       coalesce(sum(amount), 0) AS total_revenue,
       coalesce(sum(watch_time_m), 0)::BIGINT AS total_watch_time
FROM banded_users
LEFT JOIN clean_subscriptions USING (user_id)
LEFT JOIN dated_payments USING (subscription_id)
LEFT JOIN clean_viewing_logs USING (user_id)
GROUP BY ALL
