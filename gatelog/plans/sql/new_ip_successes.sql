WITH l AS (SELECT *, lower(trim(ip_address, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS k FROM (SELECT DISTINCT * FROM login_logs) WHERE user_id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, k ORDER BY attempted_at, log_id) AS rn FROM l)
SELECT log_id, user_id, k AS ip_address, attempted_at FROM r WHERE rn = 1 AND is_success
