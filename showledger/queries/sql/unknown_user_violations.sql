SELECT quality_rules.*, to_json(r)::VARCHAR AS row_data, subscription_id, user_id
FROM (FROM clean_subscriptions ANTI JOIN clean_users USING (user_id)) r
JOIN quality_rules ON rule_name = 'fk_user_check'
