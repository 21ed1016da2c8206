WITH l AS (SELECT DISTINCT * FROM login_logs)
SELECT lower(trim(ip_address, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS ip_address, count(*) AS attempts,
  count(*) FILTER (WHERE NOT is_success) AS failures,
  (count(*) FILTER (WHERE NOT is_success)) / count(*) AS failure_rate,
  count(DISTINCT user_id) AS distinct_users, min(attempted_at) AS first_seen, max(attempted_at) AS last_seen
FROM l GROUP BY 1
