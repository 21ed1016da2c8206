SELECT l.log_id, l.user_id, l.attempted_at, l.is_success, l.ip_address, l.email AS logged_email,
       a.email AS account_email, a.first_name, a.last_name, a.role, a.country
FROM (SELECT DISTINCT * FROM login_logs) l LEFT JOIN accounts a ON a.user_id = l.user_id
