SELECT subscription_id, payment_date, amount, count(*) AS charge_count,
       sum(amount) - amount AS overcharged
FROM (SELECT DISTINCT payment_id, subscription_id, payment_date, amount FROM clean_payments
      WHERE lower(trim(payment_status, ' ')) = 'success' AND amount > 0
        AND subscription_id IS NOT NULL AND payment_date IS NOT NULL)
GROUP BY subscription_id, payment_date, amount
HAVING count(*) > 1
