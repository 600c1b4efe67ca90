SELECT * RENAME (release_date AS release_year) FROM clean_content
