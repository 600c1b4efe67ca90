SELECT table_name, outcome, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS share
FROM (
    SELECT 'users' AS table_name,
           CASE WHEN user_id IS NULL THEN 'null_id'
                WHEN age IS NULL THEN 'null_age'
                WHEN age NOT BETWEEN 0 AND 150 THEN 'impossible_age'
                WHEN row_number() OVER (PARTITION BY user_id, signup_date, country, age, device_type)
                     > 1 THEN 'copy'
                WHEN age NOT BETWEEN 5 AND 120 THEN 'flagged' ELSE 'clean' END AS outcome
    FROM bronze_users
    UNION ALL
    SELECT 'content', if(content_id IS NULL, 'null_id', if(duration_min <= 0, 'flagged', 'clean'))
    FROM bronze_content
    UNION ALL
    SELECT 'subscriptions', if(subscription_id IS NULL, 'null_id',
                               if(user_id IN (SELECT user_id FROM clean_users), 'clean', 'flagged'))
    FROM bronze_subscriptions
    UNION ALL
    SELECT 'payments', if(payment_id IS NULL, 'null_id', if(amount < 0, 'flagged', 'clean'))
    FROM bronze_payments
    UNION ALL
    SELECT 'viewing_logs', if(log_id IS NULL, 'null_id', if(watch_time_m < 0, 'flagged', 'clean'))
    FROM bronze_viewing_logs
)
GROUP BY table_name, outcome
