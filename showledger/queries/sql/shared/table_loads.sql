SELECT *, lag(delivery_date) OVER loads AS previous_date, lead(delivery_date) OVER loads AS next_date
FROM (SELECT table_name, delivery_date, count(*) AS file_count, sum(row_count)::BIGINT AS row_count,
             list(checksum ORDER BY checksum) AS checksums
      FROM load_log GROUP BY ALL)
WINDOW loads AS (PARTITION BY table_name ORDER BY delivery_date)
