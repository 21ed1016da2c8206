SELECT * FROM (
  SELECT l.log_id, l.user_id, l.attempted_at,
    CASE WHEN a.is_locked_out THEN 'locked'
         WHEN a.valid_to IS NOT NULL AND a.valid_to <= l.attempted_at THEN 'expired'
         WHEN NOT coalesce(a.is_active, false) THEN 'inactive'
         WHEN a.created_at IS NOT NULL AND a.created_at > l.attempted_at THEN 'before_created' END AS reason
  FROM (SELECT DISTINCT * FROM login_logs) l JOIN accounts a USING (user_id) WHERE l.is_success)
WHERE reason IS NOT NULL
