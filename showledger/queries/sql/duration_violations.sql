SELECT quality_rules.*, to_json(r)::VARCHAR AS row_data, content_id, duration_min
FROM (FROM clean_content WHERE duration_min <= 0) r
JOIN quality_rules ON rule_name = 'duration_check'
