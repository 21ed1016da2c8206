SELECT DISTINCT * FROM (
  SELECT log_id, 'ip_address' AS column_name, CAST(length(ip_address) AS INTEGER) AS value_length, 45 AS max_length
  FROM login_logs WHERE length(ip_address) > 45
  UNION ALL
  SELECT log_id, 'email', CAST(length(email) AS INTEGER), 255 FROM login_logs WHERE length(email) > 255)
