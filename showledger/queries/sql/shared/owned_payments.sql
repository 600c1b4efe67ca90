SELECT *, (SELECT min(s.user_id) FROM clean_subscriptions s
           WHERE s.subscription_id = p.subscription_id) AS user_id
FROM dated_payments p
