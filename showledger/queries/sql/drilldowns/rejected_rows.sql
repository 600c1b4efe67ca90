SELECT * EXCLUDE (row_id) FROM silver_violations
