SELECT content_id,
       row_number() OVER (PARTITION BY content_id ORDER BY user_count DESC, next_content_id)::INT
           AS place,
       next_content_id, user_count
FROM title_moves
QUALIFY place <= 5
