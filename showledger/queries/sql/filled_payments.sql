SELECT p.* REPLACE (coalesce(user_id, if(len(owners) = 1, owners[1], NULL)) AS user_id),
       CASE WHEN user_id IS NOT NULL THEN 'given' WHEN len(owners) = 1 THEN 'filled'
            WHEN len(owners) > 1 THEN 'ambiguous' ELSE 'unknown' END AS user_source
FROM bronze_payments p
LEFT JOIN (SELECT subscription_id, list(DISTINCT user_id) AS owners FROM clean_subscriptions
           WHERE user_id IS NOT NULL GROUP BY ALL) USING (subscription_id)
