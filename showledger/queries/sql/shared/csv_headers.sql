SELECT file_id, column_index, raw_name, is_open,
       CASE name WHEN 'Unnamed:_0' THEN 'subscription_id' WHEN 'Unnamed:_0.1' THEN 'payment_id'
                 WHEN 'Unnamed:_0.2' THEN 'log_id'
                 ELSE if(starts_with(name, 'Unnamed'), NULL, name) END AS column_name
FROM (SELECT *, text AS raw_name,
             if(text = '', 'Unnamed:_' || column_index,
                coalesce(array_to_string(regexp_extract_all(text, '\S+'), '_'), '')) AS name
      FROM csv_fields WHERE record = 0)
