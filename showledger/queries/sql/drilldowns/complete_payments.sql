SELECT * FROM bronze_payments
WHERE COLUMNS(['payment_id', 'subscription_id', 'amount', 'payment_date']) IS NOT NULL
