SELECT *, date_trunc('month', payment_date)::TIMESTAMP AS month FROM clean_payments
