SELECT user_id, signup_date, country, age, device_type
FROM loaded_records WHERE table_name = 'bronze.users' AND next_date IS NULL
