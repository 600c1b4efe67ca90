SELECT file_id, column_index, raw_name, column_name FROM csv_headers
QUALIFY NOT bool_or(is_open) OVER (PARTITION BY file_id)
