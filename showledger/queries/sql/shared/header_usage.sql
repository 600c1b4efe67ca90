SELECT raw_name, column_name, count(DISTINCT file_id) AS file_count FROM header_mapping GROUP BY ALL
