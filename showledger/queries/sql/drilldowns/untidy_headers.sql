SELECT * FROM header_usage WHERE raw_name <> column_name AND NOT regexp_matches(raw_name, '^$|Unnamed:')
