SELECT file_id, column_name,
       CASE WHEN count(value) = 0 THEN 'empty'
            WHEN bool_and(is_number AND NOT regexp_matches(value, '[.eE]')
                          AND try_cast(value AS BIGINT) IS NOT NULL)
                 FILTER (value IS NOT NULL) THEN 'bigint'
            WHEN bool_and(is_number) THEN 'double'
            WHEN bool_and(lower(value) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string' END AS inferred_type,
       count(value) AS value_count, record_count - count(value) AS null_count
FROM file_verdicts JOIN csv_headers USING (file_id) LEFT JOIN csv_cells USING (file_id, column_name)
WHERE verdict = 'ok' AND column_name IS NOT NULL
GROUP BY file_id, column_name, record_count
