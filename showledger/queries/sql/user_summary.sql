WITH owned AS (SELECT DISTINCT user_id, subscription_id FROM clean_subscriptions),
people AS (SELECT DISTINCT user_id FROM clean_users)
SELECT * FROM (
    SELECT user_id, count(DISTINCT subscription_id) AS subscription_count,
           count(payment_id) AS payment_count, coalesce(sum(amount), 0) AS total_paid
    FROM people LEFT JOIN owned USING (user_id) LEFT JOIN clean_payments USING (subscription_id)
    GROUP BY user_id
) JOIN (
    SELECT user_id, count(log_id) AS view_count,
           coalesce(sum(watch_time_m), 0)::BIGINT AS watch_minutes,
           count(DISTINCT content_id) AS title_count, max(date) AS last_view
    FROM people LEFT JOIN clean_viewing_logs USING (user_id)
    GROUP BY user_id
) USING (user_id)
