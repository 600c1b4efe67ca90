SELECT * EXCLUDE (user_id, age), user_id AS row_id FROM age_violations
UNION ALL SELECT * EXCLUDE (duration_min) FROM duration_violations
UNION ALL SELECT * REPLACE (row_id::VARCHAR AS row_id) FROM streamed_violations
