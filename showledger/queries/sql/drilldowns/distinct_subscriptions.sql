SELECT *, count(*) AS copies FROM clean_subscriptions GROUP BY ALL
