SELECT DISTINCT * FROM login_logs
