WITH d AS (
  SELECT CAST(attempted_at AS DATE) AS day, count(*) AS attempts, count(*) FILTER (WHERE NOT is_success) AS failures
  FROM (SELECT DISTINCT * FROM login_logs) GROUP BY 1)
SELECT day, attempts, failures,
  CAST(sum(attempts) OVER (ORDER BY day) AS BIGINT) AS running_attempts,
  CAST(sum(failures) OVER (ORDER BY day) AS BIGINT) AS running_failures
FROM d
