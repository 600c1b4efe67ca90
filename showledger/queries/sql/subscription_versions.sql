WITH held AS (
    SELECT DISTINCT delivery_date, next_date,
           struct_pack(subscription_id, user_id, plan, start_date, end_date, status) AS version
    FROM loaded_records WHERE table_name = 'bronze.subscriptions' AND subscription_id IS NOT NULL
), marked AS (
    SELECT *, lag(next_date) OVER (PARTITION BY version ORDER BY delivery_date)
              IS DISTINCT FROM delivery_date AS starts_run
    FROM held
), runs AS (
    SELECT *, sum(starts_run::INT) OVER (PARTITION BY version ORDER BY delivery_date) AS run
    FROM marked
)
SELECT unnest(version), min(delivery_date) AS valid_from,
       last(next_date ORDER BY delivery_date) AS valid_to
FROM runs GROUP BY version, run
