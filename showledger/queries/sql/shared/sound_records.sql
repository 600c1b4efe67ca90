-- The records of all sound files, under the columns of all five tables.
SELECT file_id, table_name, delivery_date,
       max(value) FILTER (column_name = 'user_id') AS user_id,
       max(day) FILTER (column_name = 'signup_date') AS signup_date,
       max(value) FILTER (column_name = 'country') AS country,
       max(number) FILTER (column_name = 'age')::INT AS age,
       max(value) FILTER (column_name = 'device_type') AS device_type,
       max(value) FILTER (column_name = 'content_id') AS content_id,
       max(value) FILTER (column_name = 'content_type') AS content_type,
       max(value) FILTER (column_name = 'genre') AS genre,
       max(number) FILTER (column_name = 'release_date')::BIGINT AS release_date,
       max(number) FILTER (column_name = 'duration_min')::INT AS duration_min,
       max(number) FILTER (column_name = 'subscription_id')::BIGINT AS subscription_id,
       max(value) FILTER (column_name = 'plan') AS plan,
       max(day) FILTER (column_name = 'start_date') AS start_date,
       max(day) FILTER (column_name = 'end_date') AS end_date,
       max(value) FILTER (column_name = 'status') AS status,
       max(number) FILTER (column_name = 'payment_id')::BIGINT AS payment_id,
       max(number) FILTER (column_name = 'amount')::DECIMAL(18, 2) AS amount,
       max(day) FILTER (column_name = 'payment_date') AS payment_date,
       max(value) FILTER (column_name = 'payment_status') AS payment_status,
       max(value) FILTER (column_name = 'payment_method') AS payment_method,
       max(number) FILTER (column_name = 'log_id')::BIGINT AS log_id,
       max(number) FILTER (column_name = 'watch_time_m')::INT AS watch_time_m,
       max(day) FILTER (column_name = 'date') AS date,
       max(value) FILTER (column_name = 'completion_flag') AS completion_flag
FROM csv_cells JOIN known_files USING (file_id) JOIN file_verdicts USING (file_id)
WHERE verdict = 'ok'
GROUP BY file_id, table_name, delivery_date, record
