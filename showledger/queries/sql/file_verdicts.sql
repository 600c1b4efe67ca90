SELECT file_id, file_name,
       CASE WHEN body IS NULL THEN 'unreadable'
            WHEN records IS NULL THEN 'empty'
            WHEN is_open THEN 'open_quote'
            WHEN last_field > last_header THEN 'long_record'
            WHEN list_unique(names) < len(names) THEN 'repeated_column'
            WHEN NOT list_has_all(allowed, names) THEN 'unknown_column'
            WHEN NOT list_has_all(coalesce(names, []), required) THEN 'missing_column'
            WHEN has_bad_number THEN 'bad_number'
            ELSE 'ok' END AS verdict,
       if(verdict = 'ok', records, NULL) AS record_count
FROM known_files
JOIN (SELECT file_name, list(column_name) AS allowed,
             list(column_name) FILTER (kind IN ('date', 'year')) AS required
      FROM table_columns GROUP BY ALL) USING (file_name)
LEFT JOIN (SELECT file_id, max(record) AS records, bool_or(is_open) AS is_open,
                  max(column_index) AS last_field,
                  max(column_index) FILTER (record = 0) AS last_header
           FROM csv_fields GROUP BY ALL) USING (file_id)
LEFT JOIN (SELECT file_id, list(column_name) AS names FROM csv_headers
           WHERE column_name IS NOT NULL GROUP BY ALL) USING (file_id)
LEFT JOIN (SELECT DISTINCT file_id, true AS has_bad_number FROM csv_cells
           WHERE value IS NOT NULL AND number IS NULL
             AND if(kind = 'year', is_number, kind IN ('int', 'bigint', 'money'))) USING (file_id)
