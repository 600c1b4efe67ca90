SELECT * EXCLUDE (payment_method, user_id) FROM bronze_payments WHERE payment_id IS NOT NULL
