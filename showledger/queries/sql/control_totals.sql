SELECT (SELECT silver_revenue FROM revenue_reconciliation) AS silver_revenue,
       (SELECT gold_revenue FROM revenue_reconciliation) AS gold_revenue,
       (SELECT silver_users FROM user_reconciliation) AS silver_users,
       (SELECT gold_users FROM user_reconciliation) AS gold_users,
       (SELECT count(*) FROM user_mart) AS user_rows,
       (SELECT count(*) FROM content_mart) AS content_rows,
       (SELECT count(*) FROM revenue_mart) AS revenue_rows,
       (SELECT count(*) FROM dashboard_mart) AS dashboard_rows
