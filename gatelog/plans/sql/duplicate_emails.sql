SELECT rtrim(lower(email)) AS email_key, count(*) AS holders, list_sort(list(user_id)) AS user_ids
FROM accounts WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
