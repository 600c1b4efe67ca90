WITH periods AS (
    SELECT DISTINCT subscription_id, plan, start_date, end_date,
           date_trunc('month', start_date)::DATE AS first_month,
           date_trunc('month', end_date)::DATE AS last_month
    FROM clean_subscriptions WHERE start_date <= coalesce(end_date, start_date)
), months AS (
    SELECT plan, first_month AS month_start FROM periods
    UNION SELECT plan, last_month FROM periods WHERE last_month IS NOT NULL
)
SELECT m.plan, month_start,
       count(*) FILTER (start_date < month_start AND coalesce(end_date >= month_start, true))
           AS active_at_start,
       count(*) FILTER (first_month = month_start) AS started,
       count(*) FILTER (last_month = month_start) AS ended,
       active_at_start + started - ended AS active_at_end,
       count(*) FILTER (start_date < month_start AND last_month = month_start)
           / nullif(active_at_start, 0) AS churn_rate
FROM months m JOIN periods p ON p.plan IS NOT DISTINCT FROM m.plan
GROUP BY m.plan, month_start
