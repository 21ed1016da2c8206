SELECT a.country, count(*) AS attempts, count(*) FILTER (WHERE NOT l.is_success) AS failures,
  (count(*) FILTER (WHERE NOT l.is_success)) / count(*) AS failure_rate, count(DISTINCT l.user_id) AS users
FROM (SELECT DISTINCT * FROM login_logs) l JOIN accounts a USING (user_id) GROUP BY a.country
