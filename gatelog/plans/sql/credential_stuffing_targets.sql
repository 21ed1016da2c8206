SELECT user_id, CAST(attempted_at AS DATE) AS day,
  count(DISTINCT lower(trim(ip_address, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)))) AS distinct_ips, count(*) AS failures
FROM (SELECT DISTINCT * FROM login_logs) WHERE NOT is_success AND user_id IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT lower(trim(ip_address, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)))) >= 10
