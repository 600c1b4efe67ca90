SELECT *, CASE WHEN age <= 17 THEN 'under_18' WHEN age <= 25 THEN '18_25'
               WHEN age <= 35 THEN '26_35' WHEN age <= 50 THEN '36_50'
               ELSE '50_plus' END AS age_group
FROM clean_users
