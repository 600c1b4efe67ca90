WITH covered AS (
    SELECT user_id, day, min(plan) FILTER (start_date = day) AS plan
    FROM (SELECT *, unnest(generate_series(start_date, least(end_date, DATE '2025-12-31'), INTERVAL 1 DAY))::DATE AS day
          FROM clean_subscriptions WHERE user_id IS NOT NULL)
    GROUP BY ALL
), spells AS (
    SELECT first(plan ORDER BY day) AS first_plan, count(*)::INT AS tenure_days,
           max(day) = DATE '2025-12-31' AS is_running
    FROM (SELECT *, day - (row_number() OVER (PARTITION BY user_id ORDER BY day))::INT AS spell FROM covered)
    GROUP BY user_id, spell
), lengths AS (
    SELECT first_plan, tenure_days,
           (sum(count(*)) OVER (PARTITION BY first_plan ORDER BY tenure_days DESC))::BIGINT AS at_risk,
           count(*) FILTER (NOT is_running) AS ended_spells, count(*) FILTER (is_running) AS running_spells
    FROM spells GROUP BY first_plan, tenure_days
)
SELECT *, product(1 - ended_spells / at_risk) OVER (PARTITION BY first_plan ORDER BY tenure_days) AS survival
FROM lengths
