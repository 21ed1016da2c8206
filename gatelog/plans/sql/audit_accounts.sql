WITH a AS (SELECT * FROM accounts),
r AS (
  SELECT 'user_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE user_id IS NULL) AS violations FROM a
  UNION ALL SELECT 'email', 'not_null', count(*) FILTER (WHERE email IS NULL) FROM a
  UNION ALL SELECT 'password_hash', 'not_null', count(*) FILTER (WHERE password_hash IS NULL) FROM a
  UNION ALL SELECT 'salt', 'not_null', count(*) FILTER (WHERE salt IS NULL) FROM a
  UNION ALL SELECT 'first_name', 'not_null', count(*) FILTER (WHERE first_name IS NULL) FROM a
  UNION ALL SELECT 'last_name', 'not_null', count(*) FILTER (WHERE last_name IS NULL) FROM a
  UNION ALL SELECT 'role', 'not_null', count(*) FILTER (WHERE role IS NULL) FROM a
  UNION ALL SELECT 'email', 'length', count(*) FILTER (WHERE length(email) > 255) FROM a
  UNION ALL SELECT 'password_hash', 'length', count(*) FILTER (WHERE length(password_hash) > 128) FROM a
  UNION ALL SELECT 'salt', 'length', count(*) FILTER (WHERE length(salt) > 50) FROM a
  UNION ALL SELECT 'first_name', 'length', count(*) FILTER (WHERE length(first_name) > 50) FROM a
  UNION ALL SELECT 'last_name', 'length', count(*) FILTER (WHERE length(last_name) > 50) FROM a
  UNION ALL SELECT 'role', 'length', count(*) FILTER (WHERE length(role) > 1) FROM a
  UNION ALL SELECT 'phone_number', 'length', count(*) FILTER (WHERE length(phone_number) > 20) FROM a
  UNION ALL SELECT 'address', 'length', count(*) FILTER (WHERE length(address) > 255) FROM a
  UNION ALL SELECT 'postal_code', 'length', count(*) FILTER (WHERE length(postal_code) > 10) FROM a
  UNION ALL SELECT 'city', 'length', count(*) FILTER (WHERE length(city) > 50) FROM a
  UNION ALL SELECT 'country', 'length', count(*) FILTER (WHERE length(country) > 60) FROM a
  UNION ALL SELECT 'role', 'domain', count(*) FILTER (WHERE role IS NOT NULL AND role NOT IN ('A', 'C')) FROM a
  UNION ALL SELECT 'user_id', 'primary_key', count(user_id) - count(DISTINCT user_id) FROM a
  UNION ALL SELECT 'email', 'unique', count(email) - count(DISTINCT rtrim(lower(email))) FROM a
  UNION ALL SELECT 'verification_token', 'type', count(*) FILTER (WHERE verification_token IS NOT NULL AND NOT regexp_full_match(
      regexp_replace(trim(verification_token, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^\{(.*)\}$', '\1'),
      '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')) FROM a
  UNION ALL SELECT 'valid_to', 'computed', count(*) FILTER (WHERE valid_to IS DISTINCT FROM created_at + INTERVAL 6 MONTH) FROM a)
SELECT 'accounts' AS table_name, column_name, rule, CAST(violations AS BIGINT) AS violations FROM r
