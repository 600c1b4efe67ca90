SELECT user_id, cohort_month, count(*) OVER (PARTITION BY cohort_month) AS cohort_users
FROM (SELECT user_id, date_trunc('month', min(signup_date))::DATE AS cohort_month
      FROM clean_users GROUP BY user_id)
WHERE cohort_month IS NOT NULL
