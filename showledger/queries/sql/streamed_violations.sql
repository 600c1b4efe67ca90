SELECT * EXCLUDE (subscription_id, user_id), subscription_id AS row_id FROM unknown_user_violations
UNION ALL SELECT * EXCLUDE (amount) FROM amount_violations
UNION ALL SELECT * EXCLUDE (watch_time_m) FROM watch_time_violations
