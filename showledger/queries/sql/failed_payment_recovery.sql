SELECT month::DATE AS month_start, count(*) AS failed_payments,
       count(wait_days) AS recovered_payments, avg(wait_days) AS mean_wait_days
FROM (SELECT month, (SELECT min(s.payment_date) FROM clean_payments s
                     WHERE s.subscription_id = f.subscription_id
                       AND lower(trim(s.payment_status, ' ')) = 'success'
                       AND s.payment_date BETWEEN f.payment_date AND f.payment_date + 45)
                    - f.payment_date AS wait_days
      FROM distinct_payments f WHERE status = 'failed')
GROUP BY month
