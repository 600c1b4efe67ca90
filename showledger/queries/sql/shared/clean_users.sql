SELECT * FROM bronze_users WHERE user_id IS NOT NULL AND age >= 0 AND age <= 150 GROUP BY ALL
