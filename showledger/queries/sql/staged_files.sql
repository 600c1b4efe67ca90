SELECT delivery_date, table_name, count(record_count) AS sound_files,
       count(*) - count(record_count) AS broken_files,
       coalesce(sum(record_count), 0)::BIGINT AS staged_rows
FROM known_files JOIN file_verdicts USING (file_id)
GROUP BY ALL
