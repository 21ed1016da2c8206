WITH p AS (SELECT DISTINCT user_id, lower(trim(ip_address, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS ip
           FROM login_logs WHERE is_success AND user_id IS NOT NULL),
ok AS (SELECT ip FROM p GROUP BY ip HAVING count(*) <= 50)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_ips
FROM p a JOIN p b ON a.ip = b.ip AND a.user_id < b.user_id
WHERE a.ip IN (SELECT ip FROM ok) GROUP BY 1, 2
