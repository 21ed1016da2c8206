WITH l AS (SELECT DISTINCT * FROM login_logs),
h AS (SELECT log_id, attempted_at, max(attempted_at) OVER (ORDER BY log_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water FROM l)
SELECT log_id, attempted_at, high_water, epoch_us(high_water - attempted_at) / 1000000.0 AS lateness_seconds
FROM h WHERE attempted_at < high_water - INTERVAL 5 MINUTE
