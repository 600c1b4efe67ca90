SELECT *, gold_users - silver_users AS difference,
       gold_users IS NOT DISTINCT FROM silver_users AS is_equal
FROM (SELECT (SELECT count(DISTINCT user_id) FROM clean_users) AS silver_users,
             (SELECT sum(total_users)::BIGINT FROM user_mart) AS gold_users)
