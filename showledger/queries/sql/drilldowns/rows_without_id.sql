SELECT 'users' AS table_name, to_json(r)::VARCHAR AS row_data FROM bronze_users r WHERE user_id IS NULL
UNION ALL SELECT 'content', to_json(r)::VARCHAR FROM bronze_content r WHERE content_id IS NULL
UNION ALL SELECT 'subscriptions', to_json(r)::VARCHAR FROM bronze_subscriptions r
          WHERE subscription_id IS NULL
UNION ALL SELECT 'payments', to_json(r)::VARCHAR FROM bronze_payments r WHERE payment_id IS NULL
UNION ALL SELECT 'viewing_logs', to_json(r)::VARCHAR FROM bronze_viewing_logs r WHERE log_id IS NULL
