SELECT * FROM bronze_subscriptions WHERE subscription_id IS NOT NULL
