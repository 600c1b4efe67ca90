SELECT * FROM landing_files
JOIN (SELECT DISTINCT file_name, table_name FROM table_columns) USING (file_name)
