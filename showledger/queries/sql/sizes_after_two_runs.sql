SELECT table_name, row_count AS rows_after_first,
       row_count * if(table_name = 'audit.rejected_rows', 2, 1) AS rows_after_second
FROM layer_sizes
