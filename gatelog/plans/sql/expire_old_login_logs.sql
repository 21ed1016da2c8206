SELECT CAST(attempted_at AS DATE) AS day, count(DISTINCT log_id) AS log_rows,
  CASE WHEN attempted_at < TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 90 DAY THEN 'removed' ELSE 'kept' END AS action
FROM login_logs GROUP BY 1, 3
