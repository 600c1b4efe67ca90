SELECT file_id,
       CASE table_name
           WHEN 'bronze.users'
           THEN to_json(struct_pack(user_id, signup_date, country, age, device_type))
           WHEN 'bronze.content'
           THEN to_json(struct_pack(content_id, content_type, genre, release_date, duration_min))
           WHEN 'bronze.subscriptions'
           THEN to_json(struct_pack(subscription_id, user_id, plan, start_date, end_date, status))
           WHEN 'bronze.payments'
           THEN to_json(struct_pack(payment_id, subscription_id, amount, payment_date,
                                    payment_status, payment_method, user_id))
           ELSE to_json(struct_pack(log_id, user_id, content_id, genre, watch_time_m, date,
                                    completion_flag))
       END::VARCHAR AS row_data,
       table_name
FROM sound_records
