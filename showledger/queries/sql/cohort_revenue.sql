SELECT *, cumulative_revenue::DOUBLE / cohort_users AS revenue_per_user
FROM (
    SELECT cohort_month, months_since_signup, revenue,
           sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since_signup)
               AS cumulative_revenue,
           cohort_users
    FROM (SELECT cohort_month, cohort_users, coalesce(sum(amount), 0) AS revenue,
                 date_diff('month', cohort_month, payment_date)::INT AS months_since_signup
          FROM user_cohorts JOIN owned_payments USING (user_id)
          WHERE payment_date >= cohort_month
          GROUP BY ALL)
)
