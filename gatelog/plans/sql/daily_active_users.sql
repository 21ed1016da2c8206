SELECT CAST(attempted_at AS DATE) AS day,
  count(DISTINCT user_id) FILTER (WHERE is_success) AS active_users,
  count(DISTINCT user_id) AS attempting_users
FROM (SELECT DISTINCT * FROM login_logs) GROUP BY 1
