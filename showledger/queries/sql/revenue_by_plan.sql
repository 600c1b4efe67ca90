WITH monthly AS (
    SELECT month, plan, coalesce(sum(amount), 0) AS total_revenue,
           count(DISTINCT user_id) AS paying_users
    FROM dated_payments JOIN clean_subscriptions USING (subscription_id)
    GROUP BY ALL
)
SELECT m.*, m.total_revenue::DOUBLE / nullif(m.paying_users, 0) AS revenue_per_user,
       m.total_revenue - previous.total_revenue AS revenue_change
FROM monthly m
LEFT JOIN monthly previous
       ON previous.plan IS NOT DISTINCT FROM m.plan AND previous.month = m.month - INTERVAL 1 MONTH
