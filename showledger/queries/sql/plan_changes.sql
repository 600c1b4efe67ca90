WITH periods AS (
    SELECT * FROM clean_subscriptions WHERE user_id IS NOT NULL AND start_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, subscription_id
                               ORDER BY start_date, plan NULLS LAST, end_date NULLS LAST) = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY start_date, subscription_id) AS n
    FROM periods
)
SELECT a.plan AS from_plan, b.plan AS to_plan, count(*) AS move_count,
       count(DISTINCT a.user_id) AS user_count, avg(b.start_date - a.end_date) AS mean_gap_days
FROM numbered a JOIN numbered b ON b.user_id = a.user_id AND b.n = a.n + 1
GROUP BY ALL
