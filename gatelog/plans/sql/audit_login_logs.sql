WITH l AS (SELECT * FROM login_logs),
r AS (
  SELECT 'log_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE log_id IS NULL) AS violations FROM l
  UNION ALL SELECT 'user_id', 'not_null', count(*) FILTER (WHERE user_id IS NULL) FROM l
  UNION ALL SELECT 'ip_address', 'not_null', count(*) FILTER (WHERE ip_address IS NULL) FROM l
  UNION ALL SELECT 'email', 'not_null', count(*) FILTER (WHERE email IS NULL) FROM l
  UNION ALL SELECT 'attempted_at', 'not_null', count(*) FILTER (WHERE attempted_at IS NULL) FROM l
  UNION ALL SELECT 'is_success', 'not_null', count(*) FILTER (WHERE is_success IS NULL) FROM l
  UNION ALL SELECT 'ip_address', 'length', count(*) FILTER (WHERE length(ip_address) > 45) FROM l
  UNION ALL SELECT 'email', 'length', count(*) FILTER (WHERE length(email) > 255) FROM l
  UNION ALL SELECT 'log_id', 'primary_key', count(log_id) - count(DISTINCT log_id) FROM l
  UNION ALL SELECT 'user_id', 'foreign_key', count(*) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM accounts)) FROM l)
SELECT 'login_logs' AS table_name, column_name, rule, CAST(violations AS BIGINT) AS violations FROM r
