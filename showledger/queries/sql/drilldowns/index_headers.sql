SELECT * FROM header_usage WHERE raw_name <> column_name AND regexp_matches(raw_name, '^$|Unnamed:')
