WITH d AS (
  SELECT lower(trim(split_part(email, '@', -1), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS domain, is_verified
  FROM accounts WHERE email LIKE '%@%'
), k AS (SELECT * FROM d WHERE domain <> '')
SELECT domain, count(*) AS accounts, count(*) FILTER (WHERE is_verified) AS verified,
       count(*) / (SELECT count(*) FROM k) AS share
FROM k GROUP BY domain
