SELECT a.country, a.role, CASE WHEN l.is_success THEN 'success' WHEN NOT l.is_success THEN 'failure' ELSE 'unknown' END AS outcome,
  CAST(grouping(a.country, a.role, outcome) AS INTEGER) AS grouping_level, count(*) AS attempts
FROM (SELECT DISTINCT * FROM login_logs) l JOIN accounts a USING (user_id)
GROUP BY CUBE (a.country, a.role, outcome)
