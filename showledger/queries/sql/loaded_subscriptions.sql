SELECT subscription_id, user_id, plan, start_date, end_date, status
FROM loaded_records WHERE table_name = 'bronze.subscriptions' AND next_date IS NULL
