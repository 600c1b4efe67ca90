SELECT log_id, user_id, content_id, genre, watch_time_m, date, completion_flag
FROM loaded_records WHERE table_name = 'bronze.viewing_logs' AND next_date IS NULL
