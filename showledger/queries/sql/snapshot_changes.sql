WITH ids AS (
    SELECT table_name, delivery_date, next_date, id, list_sort(list(DISTINCT whole_row)) AS versions
    FROM (SELECT table_name, delivery_date, next_date,
                 CASE table_name WHEN 'bronze.users' THEN user_id
                                 WHEN 'bronze.content' THEN content_id
                                 WHEN 'bronze.subscriptions' THEN subscription_id::VARCHAR
                                 WHEN 'bronze.payments' THEN payment_id::VARCHAR
                                 ELSE log_id::VARCHAR END AS id,
                 to_json(struct_pack(*COLUMNS(* EXCLUDE (delivery_date, next_date))))::VARCHAR
                     AS whole_row
          FROM loaded_records)
    WHERE id IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT coalesce(later.table_name, earlier.table_name) AS table_name,
           coalesce(later.delivery_date, earlier.next_date) AS delivery_date,
           CASE WHEN earlier.id IS NULL THEN 'added' WHEN later.id IS NULL THEN 'removed'
                WHEN later.versions = earlier.versions THEN 'unchanged' ELSE 'changed' END AS change
    FROM ids later
    FULL JOIN ids earlier ON earlier.table_name = later.table_name AND earlier.id = later.id
                         AND earlier.next_date = later.delivery_date
)
SELECT table_name, delivery_date,
       count(*) FILTER (change = 'added') AS added, count(*) FILTER (change = 'removed') AS removed,
       count(*) FILTER (change = 'changed') AS changed,
       count(*) FILTER (change = 'unchanged') AS unchanged
FROM table_loads LEFT JOIN changes USING (table_name, delivery_date)
GROUP BY ALL
