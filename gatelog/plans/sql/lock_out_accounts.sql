WITH f AS (SELECT DISTINCT * FROM login_logs WHERE NOT is_success AND user_id IS NOT NULL),
c AS (SELECT user_id, attempted_at,
        count(*) OVER (PARTITION BY user_id ORDER BY attempted_at RANGE BETWEEN INTERVAL 15 MINUTE PRECEDING AND CURRENT ROW) AS n
      FROM f)
SELECT c.user_id, min(c.attempted_at) AS burst_at FROM c JOIN accounts a USING (user_id)
WHERE c.n >= 5 AND NOT coalesce(a.is_locked_out, false) GROUP BY c.user_id
