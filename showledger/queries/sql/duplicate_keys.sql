SELECT table_name, row_id, count(*) AS row_count, count(DISTINCT whole_row) AS distinct_rows
FROM (
    SELECT 'users' AS table_name, user_id AS row_id, to_json(r) AS whole_row FROM bronze_users r
    UNION ALL SELECT 'content', content_id, to_json(r) FROM bronze_content r
    UNION ALL SELECT 'subscriptions', subscription_id::VARCHAR, to_json(r) FROM bronze_subscriptions r
    UNION ALL SELECT 'payments', payment_id::VARCHAR, to_json(r) FROM bronze_payments r
    UNION ALL SELECT 'viewing_logs', log_id::VARCHAR, to_json(r) FROM bronze_viewing_logs r
)
WHERE row_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
