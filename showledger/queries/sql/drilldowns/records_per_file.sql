SELECT file_id, max(record) AS record_count FROM csv_fields WHERE record > 0 GROUP BY file_id
