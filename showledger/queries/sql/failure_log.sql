WITH faults AS (
    SELECT file_id, 'long_record' AS verdict, record AS record_number, NULL AS column_name, NULL AS bad_value
    FROM csv_fields ANTI JOIN csv_headers USING (file_id, column_index)
    UNION ALL
    SELECT file_id, 'repeated_column', NULL, column_name, NULL FROM csv_headers
    WHERE column_name IS NOT NULL GROUP BY file_id, column_name HAVING count(*) > 1
    UNION ALL
    SELECT file_id, 'unknown_column', NULL, column_name, NULL
    FROM csv_headers JOIN known_files USING (file_id) ANTI JOIN table_columns USING (file_name, column_name)
    WHERE column_name IS NOT NULL
    UNION ALL
    SELECT file_id, 'missing_column', NULL, column_name, NULL
    FROM known_files JOIN table_columns USING (file_name) ANTI JOIN csv_headers USING (file_id, column_name)
    WHERE kind IN ('date', 'year')
    UNION ALL
    SELECT file_id, 'bad_number', record, column_name, value FROM csv_cells
    WHERE value IS NOT NULL AND number IS NULL
      AND if(kind = 'year', is_number, kind IN ('int', 'bigint', 'money'))
)
SELECT delivery_date, table_name, file_id, verdict, record_number, column_name, bad_value
FROM known_files JOIN file_verdicts USING (file_id) LEFT JOIN faults USING (file_id, verdict)
WHERE verdict <> 'ok'
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY record_number, column_name) = 1
UNION ALL
SELECT delivery_date, table_name, NULL, status, NULL, NULL, NULL FROM export_outcomes WHERE status = 'missing'
