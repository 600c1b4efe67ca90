-- The columns of each bronze table, and how their text is read.
SELECT entity || '_raw.csv' AS file_name, 'bronze.' || entity AS table_name,
       split_part(spec, ' ', 1) AS column_name, split_part(spec, ' ', 2) AS kind
FROM (SELECT entity, unnest(specs) AS spec FROM (VALUES
    ('users', ['user_id text', 'signup_date date', 'country text', 'age int', 'device_type text']),
    ('content', ['content_id text', 'content_type text', 'genre text', 'release_date year',
                 'duration_min int']),
    ('subscriptions', ['subscription_id bigint', 'user_id text', 'plan text', 'start_date date',
                       'end_date date', 'status text']),
    ('payments', ['payment_id bigint', 'subscription_id bigint', 'amount money',
                  'payment_date date', 'payment_status text', 'payment_method text',
                  'user_id text']),
    ('viewing_logs', ['log_id bigint', 'user_id text', 'content_id text', 'genre text',
                      'watch_time_m int', 'date date', 'completion_flag text'])
) AS entities(entity, specs))
