SELECT file_id, delivery_date, table_name, file_name, record_count AS row_count,
       md5(body) AS checksum, 'success' AS status
FROM known_files JOIN file_verdicts USING (file_id, file_name)
QUALIFY bool_and(verdict = 'ok') OVER (PARTITION BY delivery_date, file_name)
