SELECT cohort_month, date_diff('month', cohort_month, date)::INT AS months_since_signup,
       cohort_users, count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) / cohort_users AS retention
FROM user_cohorts JOIN clean_viewing_logs USING (user_id)
WHERE date >= cohort_month
GROUP BY cohort_month, months_since_signup, cohort_users
