SELECT quality_rules.*, to_json(r)::VARCHAR AS row_data, payment_id, amount
FROM (FROM clean_payments WHERE amount < 0) r
JOIN quality_rules ON rule_name = 'amount_check'
