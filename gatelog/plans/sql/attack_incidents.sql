WITH f AS (SELECT date_trunc('hour', attempted_at) AS h, user_id,
             lower(trim(ip_address, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS ip
           FROM (SELECT DISTINCT * FROM login_logs) WHERE NOT is_success),
n AS (SELECT h, count(*) AS n FROM f GROUP BY h),
b AS (SELECT date_trunc('hour', min(attempted_at)) AS h0 FROM login_logs),
e AS (SELECT n.h, n.n, median(coalesce(p.n, 0)) AS expected
      FROM n CROSS JOIN range(1, 29) AS d(d) CROSS JOIN b LEFT JOIN n p ON p.h = n.h - to_days(d.d::INT)
      WHERE n.h - to_days(d.d::INT) >= b.h0 GROUP BY n.h, n.n HAVING count(*) >= 7),
hot AS (SELECT *, h - to_hours(row_number() OVER (ORDER BY h)) AS run FROM e WHERE n >= 20 AND n >= 2 * greatest(expected, 1)),
x AS (SELECT run, user_id, ip FROM f JOIN hot USING (h)),
u AS (SELECT run, user_id, count(*) AS c FROM x WHERE user_id IS NOT NULL GROUP BY ALL),
i AS (SELECT run, ip, count(*) AS c FROM x GROUP BY ALL)
SELECT min(h) AS started_at, max(h) + INTERVAL 1 HOUR AS ended_at, sum(n)::BIGINT AS failures, sum(expected) AS expected_failures,
  (SELECT count(*) FROM u WHERE u.run = hot.run) AS users, (SELECT count(*) FROM i WHERE i.run = hot.run) AS addresses,
  (SELECT first(user_id ORDER BY c DESC, user_id) FROM u WHERE u.run = hot.run) AS top_user_id,
  (SELECT first(ip ORDER BY c DESC, ip) FROM i WHERE i.run = hot.run) AS top_ip
FROM hot GROUP BY run
