WITH f AS (SELECT DISTINCT log_id, user_id, lower(trim(ip_address, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS ip, attempted_at
           FROM (SELECT DISTINCT * FROM login_logs) WHERE NOT is_success AND user_id IS NOT NULL),
p AS (SELECT DISTINCT ip, attempted_at FROM f),
s AS (SELECT p.ip, p.attempted_at, count(DISTINCT f.user_id) AS spread
      FROM p JOIN f ON f.ip = p.ip AND f.attempted_at BETWEEN p.attempted_at - INTERVAL 1 HOUR AND p.attempted_at
      GROUP BY p.ip, p.attempted_at)
SELECT s.ip AS ip_address, max(spread) AS max_spread, min(attempted_at) FILTER (WHERE spread >= 10) AS first_flagged_at,
  (SELECT count(*) FROM f WHERE f.ip = s.ip) AS failures
FROM s GROUP BY s.ip HAVING max(spread) >= 10
