SELECT rule_name, count(*) AS flagged_rows FROM silver_violations GROUP BY ALL
