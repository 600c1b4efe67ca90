WITH paid AS (
    SELECT user_id, month, sum(amount)::DOUBLE AS paid FROM collected_payments WHERE amount > 0 GROUP BY ALL
), views AS (
    SELECT DISTINCT *, date_trunc('month', date)::DATE AS month FROM bronze_viewing_logs
    WHERE log_id IS NOT NULL AND content_id IS NOT NULL AND watch_time_m > 0
), shares AS (
    SELECT user_id, month, content_id,
           paid * coalesce(watch_time_m / sum(watch_time_m) OVER (PARTITION BY user_id, month), 1) AS share
    FROM paid LEFT JOIN views USING (user_id, month)
)
SELECT month AS month_start, content_id, sum(share) AS attributed_revenue,
       count(DISTINCT user_id) AS payer_count
FROM shares GROUP BY ALL
