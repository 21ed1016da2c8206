SELECT DISTINCT l.log_id, l.user_id, l.email AS logged_email, a.email AS account_email
FROM (SELECT DISTINCT * FROM login_logs) l JOIN accounts a ON a.user_id = l.user_id
WHERE a.email IS NOT NULL AND rtrim(lower(l.email)) <> rtrim(lower(a.email))
