SELECT * FROM bronze_payments WHERE amount < 0
