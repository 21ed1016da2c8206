SELECT DISTINCT l.log_id, l.user_id, l.attempted_at FROM (SELECT DISTINCT * FROM login_logs) l JOIN accounts a USING (user_id)
WHERE l.is_success AND NOT coalesce(a.is_verified, false)
