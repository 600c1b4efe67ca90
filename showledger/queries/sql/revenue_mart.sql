SELECT month, sum(amount) AS total_revenue, count(DISTINCT user_id) AS paying_users
FROM dated_payments JOIN clean_subscriptions USING (subscription_id)
GROUP BY ALL
