SELECT table_name, column_name, value AS raw_value, count(*) AS occurrences,
       count(DISTINCT file_id) AS file_count
FROM csv_cells JOIN known_files USING (file_id) JOIN file_verdicts USING (file_id)
WHERE verdict = 'ok' AND value IS NOT NULL
  AND (kind = 'date' AND day IS NULL OR kind = 'year' AND NOT is_number)
GROUP BY ALL
