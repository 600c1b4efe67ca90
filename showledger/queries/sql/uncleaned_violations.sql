SELECT * FROM quality_rules JOIN (
    SELECT 'silver.users' AS table_name, to_json(r)::VARCHAR AS row_data, user_id AS row_id
    FROM bronze_users r WHERE age NOT BETWEEN 5 AND 120
    UNION ALL
    SELECT 'silver.content', to_json(r)::VARCHAR, content_id
    FROM bronze_content r WHERE duration_min <= 0
    UNION ALL
    SELECT 'silver.subscriptions', to_json(r)::VARCHAR, subscription_id::VARCHAR
    FROM bronze_subscriptions r ANTI JOIN clean_users USING (user_id)
    UNION ALL
    SELECT 'silver.payments', to_json(r)::VARCHAR, payment_id::VARCHAR
    FROM bronze_payments r WHERE amount < 0
    UNION ALL
    SELECT 'silver.viewing_logs', to_json(r)::VARCHAR, log_id::VARCHAR
    FROM bronze_viewing_logs r WHERE watch_time_m < 0
) USING (table_name)
