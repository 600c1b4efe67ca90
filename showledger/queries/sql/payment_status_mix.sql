SELECT *, payment_count / sum(payment_count) OVER (PARTITION BY month, payment_method) AS share
FROM (SELECT date_trunc('month', payment_date)::TIMESTAMP AS month, payment_method, payment_status,
             count(*) AS payment_count, coalesce(sum(amount), 0) AS total_amount
      FROM bronze_payments WHERE payment_id IS NOT NULL GROUP BY ALL)
