WITH s AS (
  SELECT user_id, max(attempted_at) AS last_success_at FROM login_logs
  WHERE is_success AND user_id IS NOT NULL AND attempted_at < TIMESTAMP '2026-07-01 00:00:00'
  GROUP BY user_id)
SELECT a.user_id, s.last_success_at FROM accounts a LEFT JOIN s USING (user_id)
WHERE NOT coalesce(a.is_locked_out, false) AND coalesce(a.is_verified, false) AND coalesce(a.is_active, false)
  AND (a.valid_to IS NULL OR a.valid_to > TIMESTAMP '2026-07-01 00:00:00')
  AND (s.last_success_at IS NULL OR s.last_success_at < TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 60 DAY)
