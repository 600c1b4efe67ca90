SELECT * EXCLUDE (total_revenue, total_watch_time) FROM dashboard_mart
