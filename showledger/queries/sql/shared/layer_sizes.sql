SELECT table_name, row_count FROM silver_summary
UNION ALL SELECT 'gold.user_metrics', count(*) FROM user_mart
UNION ALL SELECT 'gold.content_metrics', count(*) FROM content_mart
UNION ALL SELECT 'gold.revenue_metrics', count(*) FROM revenue_mart
UNION ALL SELECT 'gold.dashboard_metrics', count(*) FROM dashboard_mart
UNION ALL SELECT 'audit.rejected_rows', count(*) FROM silver_violations
