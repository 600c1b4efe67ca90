SELECT quality_rules.*, to_json(r)::VARCHAR AS row_data, log_id, watch_time_m
FROM (FROM clean_viewing_logs WHERE watch_time_m < 0) r
JOIN quality_rules ON rule_name = 'watch_time_check'
