-- The table, name and reason that each rule writes to the audit table.
SELECT * FROM (VALUES
    ('silver.users', 'age_range_check', 'Age must be between 5 and 120'),
    ('silver.content', 'duration_check', 'Duration must be > 0'),
    ('silver.subscriptions', 'fk_user_check', 'User does not exist'),
    ('silver.payments', 'amount_check', 'Payment amount cannot be negative'),
    ('silver.viewing_logs', 'watch_time_check', 'Watch time cannot be negative')
) AS rules(table_name, rule_name, rejection_reason)
