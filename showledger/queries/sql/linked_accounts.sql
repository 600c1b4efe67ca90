WITH RECURSIVE paid_for AS (
    SELECT p.user_id AS payer, s.user_id AS holder
    FROM bronze_payments p JOIN clean_subscriptions s USING (subscription_id)
    WHERE payment_id IS NOT NULL AND p.user_id <> s.user_id
), links AS (
    SELECT payer AS a, holder AS b FROM paid_for UNION SELECT holder, payer FROM paid_for
), reached AS (
    SELECT a AS user_id, a AS other FROM links
    UNION SELECT user_id, b FROM reached JOIN links ON a = other
)
SELECT user_id, min(other) AS group_id, count(DISTINCT other) AS group_size
FROM reached GROUP BY user_id
