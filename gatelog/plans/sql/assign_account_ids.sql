SELECT seq, CAST((SELECT max(user_id) FROM accounts) + row_number() OVER (ORDER BY seq) AS BIGINT) AS user_id
FROM (SELECT DISTINCT seq FROM signups)
