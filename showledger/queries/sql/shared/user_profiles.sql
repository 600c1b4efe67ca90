SELECT user_id, country, age_group FROM banded_users
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY age DESC, country NULLS LAST) = 1
