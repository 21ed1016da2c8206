WITH c AS (SELECT lower(trim(ip_address, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS ip_address, count(*) AS failures, count(DISTINCT user_id) AS users
           FROM (SELECT DISTINCT * FROM login_logs) WHERE NOT is_success GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY failures DESC, ip_address) AS INTEGER) AS rank, ip_address, failures, users
FROM c ORDER BY failures DESC, ip_address LIMIT 10
