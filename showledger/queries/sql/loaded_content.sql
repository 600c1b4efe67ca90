SELECT content_id, content_type, genre, release_date, duration_min
FROM loaded_records WHERE table_name = 'bronze.content' AND next_date IS NULL
