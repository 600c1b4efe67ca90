WITH runs AS (
    SELECT DISTINCT delivery_date AS run_date FROM landing_files
), seen AS (
    SELECT * FROM runs
    JOIN loaded_records ON delivery_date <= run_date AND coalesce(run_date < next_date, true)
), people AS (
    SELECT DISTINCT run_date, user_id, signup_date, country, age, device_type FROM seen
    WHERE table_name = 'bronze.users' AND age BETWEEN 0 AND 150
), flagged AS (
    SELECT run_date, 'age_range_check' AS rule_name, user_id AS row_id FROM people
    WHERE age NOT BETWEEN 5 AND 120
    UNION ALL SELECT run_date, 'duration_check', content_id FROM seen WHERE duration_min <= 0
    UNION ALL SELECT run_date, 'fk_user_check', subscription_id::VARCHAR
              FROM seen ANTI JOIN people USING (run_date, user_id)
              WHERE table_name = 'bronze.subscriptions'
    UNION ALL SELECT run_date, 'amount_check', payment_id::VARCHAR FROM seen WHERE amount < 0
    UNION ALL SELECT run_date, 'watch_time_check', log_id::VARCHAR FROM seen WHERE watch_time_m < 0
)
SELECT rule_name, row_id, min(run_date) AS first_flagged, max(run_date) AS last_flagged,
       count(DISTINCT run_date) AS flagged_runs, count(*) AS audit_rows,
       max(run_date) = (SELECT max(run_date) FROM runs) AS is_open
FROM flagged WHERE row_id IS NOT NULL
GROUP BY rule_name, row_id
