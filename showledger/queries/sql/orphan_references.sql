SELECT reference_name, count(keys.reference_name) AS child_rows,
       count(keys.reference_name) FILTER (key IS NULL) AS null_rows,
       count(key) FILTER (NOT known) AS orphan_rows,
       count(DISTINCT key) FILTER (NOT known) AS orphan_keys
FROM (VALUES ('subscriptions.user_id'), ('payments.user_id'), ('viewing_logs.user_id'),
             ('payments.subscription_id'), ('viewing_logs.content_id')) AS names(reference_name)
LEFT JOIN (
    SELECT 'subscriptions.user_id' AS reference_name, user_id AS key,
           user_id IN (SELECT user_id FROM clean_users) AS known
    FROM clean_subscriptions
    UNION ALL
    SELECT 'payments.user_id', user_id, user_id IN (SELECT user_id FROM clean_users)
    FROM bronze_payments WHERE payment_id IS NOT NULL
    UNION ALL
    SELECT 'viewing_logs.user_id', user_id, user_id IN (SELECT user_id FROM clean_users)
    FROM clean_viewing_logs
    UNION ALL
    SELECT 'payments.subscription_id', subscription_id::VARCHAR,
           subscription_id IN (SELECT subscription_id FROM clean_subscriptions)
    FROM clean_payments
    UNION ALL
    SELECT 'viewing_logs.content_id', content_id,
           content_id IN (SELECT content_id FROM clean_content)
    FROM clean_viewing_logs
) keys USING (reference_name)
GROUP BY reference_name
