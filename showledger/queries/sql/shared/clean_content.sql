SELECT * FROM bronze_content WHERE content_id IS NOT NULL
