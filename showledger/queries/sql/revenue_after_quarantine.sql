WITH passing AS (
    SELECT * FROM clean_subscriptions
    WHERE user_id IN (SELECT user_id FROM clean_users WHERE age BETWEEN 5 AND 120)
), judged AS (
    SELECT *, coalesce(amount, 0) >= 0
              AND EXISTS (FROM passing s WHERE s.subscription_id = p.subscription_id) AS passes
    FROM dated_payments p
)
SELECT month, count(*) FILTER (passes) AS passed_payments,
       coalesce(sum(amount) FILTER (passes), 0) AS total_revenue,
       (SELECT count(DISTINCT user_id) FROM judged other JOIN passing USING (subscription_id)
        WHERE other.passes AND other.month IS NOT DISTINCT FROM judged.month) AS paying_users,
       count(*) FILTER (NOT passes) AS quarantined_payments,
       coalesce(sum(amount) FILTER (NOT passes), 0) AS quarantined_amount
FROM judged
GROUP BY month
