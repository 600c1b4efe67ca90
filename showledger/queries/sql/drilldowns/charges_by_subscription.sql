SELECT subscription_id, sum(amount) AS total_paid FROM clean_payments GROUP BY ALL
