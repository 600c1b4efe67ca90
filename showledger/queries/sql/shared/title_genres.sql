SELECT DISTINCT content_id, genre FROM clean_content
