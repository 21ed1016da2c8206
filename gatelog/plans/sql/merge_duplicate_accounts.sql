WITH s AS (SELECT user_id, min(user_id) OVER (PARTITION BY rtrim(lower(email))) AS survivor_id FROM accounts WHERE email IS NOT NULL)
SELECT user_id, survivor_id, (SELECT count(DISTINCT log_id) FROM login_logs l WHERE l.user_id = s.user_id) AS log_rows
FROM s WHERE user_id <> survivor_id
