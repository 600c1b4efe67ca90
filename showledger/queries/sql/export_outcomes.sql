WITH slots AS (
    SELECT DISTINCT delivery_date, unnest((SELECT list(table_name) FROM table_columns)) AS table_name
    FROM landing_files
), delivered AS (
    SELECT delivery_date, table_name, count(file_id) AS files
    FROM slots LEFT JOIN known_files USING (delivery_date, table_name) GROUP BY ALL
)
SELECT delivery_date, table_name,
       CASE WHEN files = 0 THEN 'missing' WHEN row_count IS NULL THEN 'failed'
            ELSE 'success' END AS status,
       files AS file_count, row_count AS rows_loaded,
       coalesce((SELECT arg_max(l.row_count, l.delivery_date) FROM table_loads l
                 WHERE l.table_name = d.table_name AND l.delivery_date <= d.delivery_date), 0)
           AS table_rows
FROM delivered d LEFT JOIN table_loads USING (delivery_date, table_name)
