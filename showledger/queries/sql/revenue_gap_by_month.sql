SELECT month, coalesce(sum(amount), 0) AS silver_revenue,
       count(*) FILTER (matches = 0) AS orphan_payments,
       coalesce(sum(amount) FILTER (matches = 0), 0) AS orphan_revenue,
       coalesce(sum(amount * (matches - 1)) FILTER (matches > 0), 0) AS repeated_revenue,
       coalesce(sum(amount * matches), 0) AS gold_revenue
FROM (SELECT *, (SELECT count(*) FROM clean_subscriptions s
                 WHERE s.subscription_id = p.subscription_id) AS matches
      FROM dated_payments p)
GROUP BY month
