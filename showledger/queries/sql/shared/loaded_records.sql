SELECT r.* EXCLUDE (file_id), next_date
FROM sound_records r JOIN table_loads USING (table_name, delivery_date)
