WITH l AS (SELECT DISTINCT * FROM login_logs WHERE user_id IS NOT NULL)
SELECT s.log_id, s.user_id, s.attempted_at, count(*) AS prior_failures
FROM l s JOIN l f ON f.user_id = s.user_id AND NOT f.is_success
  AND f.attempted_at >= s.attempted_at - INTERVAL 15 MINUTE AND f.attempted_at < s.attempted_at
WHERE s.is_success GROUP BY s.log_id, s.user_id, s.attempted_at HAVING count(*) >= 5
