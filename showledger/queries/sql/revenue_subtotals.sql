SELECT grouping(month, country, age_group)::INT AS rolled_up, month, country, age_group,
       coalesce(sum(amount), 0) AS total_revenue, count(DISTINCT user_id) AS paying_users
FROM owned_payments JOIN user_profiles USING (user_id)
GROUP BY CUBE (month, country, age_group)
HAVING count(*) > 0
