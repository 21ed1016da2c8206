WITH f AS (SELECT DISTINCT * FROM login_logs WHERE NOT is_success AND user_id IS NOT NULL),
c AS (SELECT log_id, user_id, attempted_at,
        count(*) OVER (PARTITION BY user_id ORDER BY attempted_at RANGE BETWEEN INTERVAL 15 MINUTE PRECEDING AND CURRENT ROW) AS window_failures
      FROM f)
SELECT * FROM c WHERE window_failures >= 5
