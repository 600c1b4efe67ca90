SELECT user_id, month, country, age_group, count(subscription_id) > 0 AS has_subscription,
       sum(amount) AS revenue, sum(watch_time_m)::DECIMAL(38, 0) AS watch_time
FROM banded_users
LEFT JOIN clean_subscriptions USING (user_id)
LEFT JOIN dated_payments USING (subscription_id)
LEFT JOIN clean_viewing_logs USING (user_id)
GROUP BY ALL
