WITH d AS (
  SELECT date_trunc('hour', attempted_at) AS hour, count(*) AS attempts, count(*) FILTER (WHERE NOT is_success) AS failures
  FROM (SELECT DISTINCT * FROM login_logs) GROUP BY 1)
SELECT hour, attempts, failures,
  CAST(sum(attempts) OVER (ORDER BY hour) AS BIGINT) AS running_attempts,
  CAST(sum(failures) OVER (ORDER BY hour) AS BIGINT) AS running_failures
FROM d
