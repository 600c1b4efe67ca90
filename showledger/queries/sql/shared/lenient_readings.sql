SELECT kind, table_name, column_name, value AS raw_value, day, number, count(*) AS occurrences,
       count(DISTINCT file_id) AS file_count
FROM csv_cells JOIN known_files USING (file_id) JOIN file_verdicts USING (file_id)
WHERE verdict = 'ok' AND value IS NOT NULL AND kind IN ('date', 'year')
GROUP BY ALL
