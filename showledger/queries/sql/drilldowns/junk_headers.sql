SELECT * FROM header_usage WHERE column_name IS NULL
