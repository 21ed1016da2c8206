WITH l AS (SELECT *, lower(trim(ip_address, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS k FROM (SELECT DISTINCT * FROM login_logs) WHERE user_id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, k ORDER BY attempted_at, log_id) AS kn,
        row_number() OVER (PARTITION BY user_id ORDER BY attempted_at, log_id) AS un FROM l),
c AS (SELECT DISTINCT seq, user_id, changed_at FROM account_changes WHERE email IS NOT NULL)
SELECT c.seq, c.user_id, c.changed_at, r.log_id, r.k AS ip_address, r.attempted_at
FROM c JOIN r ON r.user_id = c.user_id AND r.kn = 1 AND r.un > 1 AND r.is_success
  AND r.attempted_at BETWEEN c.changed_at - INTERVAL 24 HOUR AND c.changed_at
QUALIFY row_number() OVER (PARTITION BY c.seq ORDER BY r.attempted_at DESC, r.log_id DESC) = 1
