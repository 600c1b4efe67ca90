SELECT t.genre AS catalog_genre, v.genre AS logged_genre, count(*) AS view_count,
       count(DISTINCT content_id) AS title_count,
       coalesce(sum(watch_time_m), 0)::BIGINT AS watch_minutes
FROM clean_viewing_logs v JOIN title_genres t USING (content_id)
WHERE NOT EXISTS (FROM clean_content c
                  WHERE c.content_id = v.content_id AND c.genre IS NOT DISTINCT FROM v.genre)
GROUP BY ALL
