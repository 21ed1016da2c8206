SELECT log_id, count(*) AS copies, (SELECT count(*) FROM (SELECT DISTINCT * FROM login_logs x WHERE x.log_id = l.log_id)) AS variants
FROM login_logs l GROUP BY log_id HAVING count(*) > 1
