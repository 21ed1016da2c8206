WITH s AS (SELECT DISTINCT * FROM signups),
j AS (
  SELECT seq, email, list_sort(list_filter([
    CASE WHEN NOT ((is_verified IS NULL OR lower(trim(is_verified, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('1', 'true', '0', 'false'))
                   AND (verification_token IS NULL OR regexp_full_match(regexp_replace(trim(verification_token, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^\{(.*)\}$', '\1'), '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')))
         THEN 'type' END,
    CASE WHEN email IS NULL OR password_hash IS NULL OR salt IS NULL OR first_name IS NULL OR last_name IS NULL OR role IS NULL
         THEN 'not_null' END,
    CASE WHEN coalesce(length(email) > 255, false) OR coalesce(length(password_hash) > 128, false)
           OR coalesce(length(salt) > 50, false) OR coalesce(length(first_name) > 50, false)
           OR coalesce(length(last_name) > 50, false) OR coalesce(length(role) > 1, false)
           OR coalesce(length(phone_number) > 20, false) OR coalesce(length(address) > 255, false)
           OR coalesce(length(postal_code) > 10, false) OR coalesce(length(city) > 50, false)
           OR coalesce(length(country) > 60, false) THEN 'length' END,
    CASE WHEN role IS NOT NULL AND role NOT IN ('A', 'C') THEN 'domain' END], lambda x: x IS NOT NULL)) AS row_rules
  FROM s),
c AS (SELECT seq, rtrim(lower(email)) AS k FROM j
      WHERE len(row_rules) = 0
        AND rtrim(lower(email)) NOT IN (SELECT rtrim(lower(email)) FROM accounts WHERE email IS NOT NULL)),
win AS (SELECT min(seq) AS seq FROM c GROUP BY k),
v AS (SELECT seq, CASE WHEN len(row_rules) = 0 AND seq NOT IN (SELECT seq FROM win) THEN ['unique'] ELSE row_rules END AS rules FROM j)
SELECT seq, CASE WHEN len(rules) = 0 THEN 'accepted' ELSE 'rejected' END AS outcome,
  CASE WHEN len(rules) = 0 THEN CAST((SELECT max(user_id) FROM accounts) + row_number() OVER (PARTITION BY len(rules) = 0 ORDER BY seq) AS BIGINT) END AS user_id,
  rules
FROM v
