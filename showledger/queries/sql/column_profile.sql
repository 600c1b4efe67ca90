WITH statistics AS (
    UNPIVOT (SELECT 'users' AS table_name, count(*) AS row_count,
                    [count(COLUMNS(*))::VARCHAR, count(DISTINCT COLUMNS(*))::VARCHAR,
                     min(COLUMNS(*))::VARCHAR, max(COLUMNS(*))::VARCHAR] FROM bronze_users)
    ON COLUMNS(* EXCLUDE (table_name, row_count))
    UNION ALL
    UNPIVOT (SELECT 'content' AS table_name, count(*) AS row_count,
                    [count(COLUMNS(*))::VARCHAR, count(DISTINCT COLUMNS(*))::VARCHAR,
                     min(COLUMNS(*))::VARCHAR, max(COLUMNS(*))::VARCHAR] FROM bronze_content)
    ON COLUMNS(* EXCLUDE (table_name, row_count))
    UNION ALL
    UNPIVOT (SELECT 'subscriptions' AS table_name, count(*) AS row_count,
                    [count(COLUMNS(*))::VARCHAR, count(DISTINCT COLUMNS(*))::VARCHAR,
                     min(COLUMNS(*))::VARCHAR, max(COLUMNS(*))::VARCHAR] FROM bronze_subscriptions)
    ON COLUMNS(* EXCLUDE (table_name, row_count))
    UNION ALL
    UNPIVOT (SELECT 'payments' AS table_name, count(*) AS row_count,
                    [count(COLUMNS(*))::VARCHAR, count(DISTINCT COLUMNS(*))::VARCHAR,
                     min(COLUMNS(*))::VARCHAR, max(COLUMNS(*))::VARCHAR] FROM bronze_payments)
    ON COLUMNS(* EXCLUDE (table_name, row_count))
    UNION ALL
    UNPIVOT (SELECT 'viewing_logs' AS table_name, count(*) AS row_count,
                    [count(COLUMNS(*))::VARCHAR, count(DISTINCT COLUMNS(*))::VARCHAR,
                     min(COLUMNS(*))::VARCHAR, max(COLUMNS(*))::VARCHAR] FROM bronze_viewing_logs)
    ON COLUMNS(* EXCLUDE (table_name, row_count))
)
SELECT table_name, name AS column_name, row_count, row_count - value[1]::BIGINT AS null_count,
       value[2]::BIGINT AS distinct_count, value[3] AS min_value, value[4] AS max_value
FROM statistics
