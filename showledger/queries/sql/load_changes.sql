SELECT l.table_name, l.delivery_date, l.file_count, l.row_count, l.previous_date,
       l.row_count - previous.row_count AS row_change,
       l.checksums = previous.checksums AS is_unchanged
FROM table_loads l
LEFT JOIN table_loads previous
       ON previous.table_name = l.table_name AND previous.delivery_date = l.previous_date
