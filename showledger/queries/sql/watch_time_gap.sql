SELECT coalesce(sum(watch_time_m), 0)::BIGINT AS silver_minutes,
       coalesce(sum(watch_time_m) FILTER (matches = 0), 0)::BIGINT AS orphan_minutes,
       coalesce(sum(watch_time_m * (matches - 1)) FILTER (matches > 0), 0)::BIGINT
           AS repeated_minutes,
       (SELECT coalesce(sum(total_watch_time), 0)::BIGINT FROM content_mart) AS gold_minutes
FROM (SELECT *, (SELECT count(*) FROM clean_content c WHERE c.content_id = v.content_id) AS matches
      FROM clean_viewing_logs v)
