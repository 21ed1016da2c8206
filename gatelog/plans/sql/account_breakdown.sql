SELECT CASE grouping(country, city) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'total' END AS level,
       country, city, count(*) AS accounts,
       count(*) FILTER (WHERE is_verified) AS verified,
       count(*) FILTER (WHERE is_locked_out) AS locked
FROM accounts GROUP BY ROLLUP (country, city)
