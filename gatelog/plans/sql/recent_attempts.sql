SELECT user_id, CAST(rk AS INTEGER) AS rank, log_id, attempted_at, is_success, ip_address FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY attempted_at DESC, log_id DESC) AS rk
  FROM (SELECT DISTINCT * FROM login_logs) WHERE user_id IS NOT NULL)
WHERE rk <= 3
