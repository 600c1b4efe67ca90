SELECT subscription_id, user_id, plan, start_date, end_date, status,
       min(delivery_date) OVER (PARTITION BY subscription_id) AS first_delivery,
       delivery_date AS last_delivery
FROM loaded_records
WHERE table_name = 'bronze.subscriptions' AND subscription_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY subscription_id
    ORDER BY delivery_date DESC, start_date DESC NULLS LAST, end_date DESC NULLS LAST,
             user_id DESC NULLS LAST, plan DESC NULLS LAST, status DESC NULLS LAST) = 1
