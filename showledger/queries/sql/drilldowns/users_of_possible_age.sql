SELECT * FROM bronze_users WHERE age >= 0 AND age <= 150
