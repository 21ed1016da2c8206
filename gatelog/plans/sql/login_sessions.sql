WITH l AS (SELECT * FROM (SELECT DISTINCT * FROM login_logs) WHERE user_id IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(attempted_at) OVER w IS NULL OR attempted_at - lag(attempted_at) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS st
      FROM l WINDOW w AS (PARTITION BY user_id ORDER BY attempted_at)),
n AS (SELECT *, sum(st) OVER (PARTITION BY user_id ORDER BY attempted_at, st DESC ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_id, min(attempted_at) AS session_start, max(attempted_at) AS session_end, count(*) AS attempts,
  count(*) FILTER (WHERE is_success) AS successes, count(*) FILTER (WHERE NOT is_success) AS failures
FROM n GROUP BY user_id, sid
