SELECT age_group, age, count(DISTINCT user_id) AS total_users FROM banded_users GROUP BY ALL
