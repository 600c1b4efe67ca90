SELECT *, gold_revenue - silver_revenue AS difference,
       gold_revenue IS NOT DISTINCT FROM silver_revenue AS is_equal
FROM (SELECT (SELECT sum(amount) FROM clean_payments) AS silver_revenue,
             (SELECT sum(total_revenue) FROM revenue_mart) AS gold_revenue)
