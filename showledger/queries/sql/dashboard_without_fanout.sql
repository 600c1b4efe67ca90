SELECT month, country, age_group,
       count(DISTINCT user_id) FILTER (payment_id IS NOT NULL) AS paying_users,
       count(DISTINCT user_id) FILTER (log_id IS NOT NULL) AS viewing_users,
       coalesce(sum(amount), 0) AS total_revenue,
       coalesce(sum(watch_time_m), 0)::BIGINT AS total_watch_time
FROM (SELECT * FROM owned_payments
      UNION ALL BY NAME
      SELECT *, date_trunc('month', date)::TIMESTAMP AS month FROM clean_viewing_logs)
JOIN user_profiles USING (user_id)
GROUP BY ALL
