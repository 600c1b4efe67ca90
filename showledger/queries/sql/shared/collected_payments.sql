SELECT owner AS user_id, month, amount
FROM distinct_payments
JOIN (SELECT subscription_id, min(user_id) AS owner FROM clean_subscriptions GROUP BY ALL)
    USING (subscription_id)
WHERE status = 'success' AND owner IS NOT NULL AND month IS NOT NULL AND amount IS NOT NULL
