SELECT table_name, rule_name, row_count, distinct_ids,
       (SELECT count(*) FROM silver_violations v WHERE v.rule_name = r.rule_name) AS flagged_rows
FROM quality_rules r JOIN (
    SELECT 'silver.users' AS table_name, count(*) AS row_count,
           count(DISTINCT user_id) AS distinct_ids FROM clean_users
    UNION ALL SELECT 'silver.content', count(*), count(DISTINCT content_id) FROM clean_content
    UNION ALL SELECT 'silver.subscriptions', count(*), count(DISTINCT subscription_id)
              FROM clean_subscriptions
    UNION ALL SELECT 'silver.payments', count(*), count(DISTINCT payment_id) FROM clean_payments
    UNION ALL SELECT 'silver.viewing_logs', count(*), count(DISTINCT log_id) FROM clean_viewing_logs
) USING (table_name)
