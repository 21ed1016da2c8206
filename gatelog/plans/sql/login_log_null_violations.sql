SELECT DISTINCT log_id, column_name FROM (
  SELECT log_id, 'log_id' AS column_name FROM login_logs WHERE log_id IS NULL
  UNION ALL SELECT log_id, 'user_id' FROM login_logs WHERE user_id IS NULL
  UNION ALL SELECT log_id, 'ip_address' FROM login_logs WHERE ip_address IS NULL
  UNION ALL SELECT log_id, 'email' FROM login_logs WHERE email IS NULL
  UNION ALL SELECT log_id, 'attempted_at' FROM login_logs WHERE attempted_at IS NULL
  UNION ALL SELECT log_id, 'is_success' FROM login_logs WHERE is_success IS NULL)
