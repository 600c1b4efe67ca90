WITH monthly AS (
    SELECT user_id, month, sum(amount) AS paid, min(month) OVER (PARTITION BY user_id) AS first_month
    FROM collected_payments
    GROUP BY user_id, month
)
SELECT coalesce(m.month, previous.month + INTERVAL 1 MONTH)::DATE AS month_start,
       CASE WHEN m.paid IS NULL THEN 'lapsed' WHEN m.month = m.first_month THEN 'new'
            WHEN previous.paid IS NULL THEN 'returned' WHEN m.paid > previous.paid THEN 'paid_more'
            WHEN m.paid < previous.paid THEN 'paid_less' ELSE 'paid_same' END AS movement,
       count(*) AS user_count,
       sum(coalesce(m.paid, 0) - coalesce(previous.paid, 0)) AS revenue_change
FROM monthly m
FULL JOIN monthly previous
       ON previous.user_id = m.user_id AND previous.month + INTERVAL 1 MONTH = m.month
WHERE month_start <= (SELECT max(month) FROM monthly)
GROUP BY ALL
