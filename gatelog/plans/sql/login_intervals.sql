WITH s AS (SELECT user_id, attempted_at FROM (SELECT DISTINCT * FROM login_logs) WHERE is_success AND user_id IS NOT NULL),
g AS (SELECT user_id, attempted_at - lag(attempted_at) OVER (PARTITION BY user_id ORDER BY attempted_at) AS gap FROM s)
SELECT user_id, count(*) AS successes,
  epoch_us(max(attempted_at) - min(attempted_at)) / 3600000000.0 / (count(*) - 1) AS mean_gap_hours,
  (SELECT max(epoch_us(gap)) FROM g WHERE g.user_id = s.user_id) / 3600000000.0 AS max_gap_hours
FROM s GROUP BY user_id HAVING count(*) >= 2
