WITH s AS (SELECT DISTINCT user_id, CAST(attempted_at AS DATE) AS d FROM login_logs WHERE is_success AND user_id IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(CAST(attempted_at AS DATE)), max(CAST(attempted_at AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day FROM login_logs)
SELECT day,
  (SELECT count(DISTINCT user_id) FROM s WHERE s.d BETWEEN days.day - 6 AND days.day) AS active_7d,
  (SELECT count(DISTINCT user_id) FROM s WHERE s.d BETWEEN days.day - 27 AND days.day) AS active_28d
FROM days
