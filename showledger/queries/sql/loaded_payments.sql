SELECT payment_id, subscription_id, amount, payment_date, payment_status, payment_method, user_id
FROM loaded_records WHERE table_name = 'bronze.payments' AND next_date IS NULL
