SELECT quality_rules.*, to_json(r)::VARCHAR AS row_data, user_id, age
FROM (FROM clean_users WHERE age NOT BETWEEN 5 AND 120) r
JOIN quality_rules ON rule_name = 'age_range_check'
