WITH visits AS (
    SELECT DISTINCT user_id, date FROM clean_viewing_logs
    WHERE user_id IS NOT NULL AND date IS NOT NULL
)
SELECT view_date, count(DISTINCT user_id) FILTER (date = view_date) AS viewers_1d,
       count(DISTINCT user_id) FILTER (date > view_date - 7) AS viewers_7d,
       count(DISTINCT user_id) AS viewers_28d
FROM (SELECT DISTINCT date AS view_date FROM visits)
JOIN visits ON date <= view_date AND date > view_date - 28
GROUP BY view_date
