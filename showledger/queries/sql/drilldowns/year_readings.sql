SELECT table_name, column_name, raw_value, number::BIGINT AS loads_as, occurrences, file_count
FROM lenient_readings WHERE kind = 'year'
