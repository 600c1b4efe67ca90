SELECT date_trunc('month', signup_date)::TIMESTAMP AS month, count(DISTINCT user_id) AS new_users
FROM clean_users GROUP BY ALL
