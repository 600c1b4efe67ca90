SELECT * FROM clean_payments ANTI JOIN clean_subscriptions USING (subscription_id)
