SELECT DISTINCT log_id, user_id FROM login_logs
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM accounts)
