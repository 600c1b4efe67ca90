SELECT DISTINCT *, date_trunc('month', payment_date)::DATE AS month,
       lower(trim(payment_status, ' ')) AS status
FROM bronze_payments WHERE payment_id IS NOT NULL
