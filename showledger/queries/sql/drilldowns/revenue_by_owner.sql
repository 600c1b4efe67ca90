SELECT subscription_id, user_id, month, sum(amount) AS revenue
FROM dated_payments JOIN clean_subscriptions USING (subscription_id)
GROUP BY ALL
