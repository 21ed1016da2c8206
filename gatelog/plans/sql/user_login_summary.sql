WITH l AS (SELECT DISTINCT * FROM login_logs)
SELECT a.user_id, a.email, count(l.user_id) AS attempts,
  count(*) FILTER (WHERE l.is_success) AS successes,
  count(*) FILTER (WHERE NOT l.is_success) AS failures,
  max(l.attempted_at) FILTER (WHERE l.is_success) AS last_success_at,
  max(l.attempted_at) FILTER (WHERE NOT l.is_success) AS last_failure_at
FROM accounts a LEFT JOIN l ON l.user_id = a.user_id GROUP BY a.user_id, a.email
