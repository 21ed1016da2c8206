SELECT user_id, created_at FROM accounts a
WHERE NOT EXISTS (SELECT 1 FROM login_logs l WHERE l.user_id = a.user_id)
