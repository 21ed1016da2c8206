WITH a AS (SELECT user_id, rtrim(lower(email)) AS k, list_filter([
    CASE WHEN role NOT IN ('A', 'C') THEN 'domain' END,
    CASE WHEN length(email) > 255 OR length(password_hash) > 128 OR length(salt) > 50 OR length(first_name) > 50
      OR length(last_name) > 50 OR length(role) > 1 OR length(phone_number) > 20 OR length(address) > 255
      OR length(postal_code) > 10 OR length(city) > 50 OR length(country) > 60 THEN 'length' END,
    CASE WHEN email IS NULL OR password_hash IS NULL OR salt IS NULL OR first_name IS NULL OR last_name IS NULL OR role IS NULL THEN 'not_null' END,
    CASE WHEN NOT regexp_full_match(regexp_replace(trim(verification_token, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^\{(.*)\}$', '\1'),
      '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN 'type' END], lambda x: x IS NOT NULL) AS r FROM accounts),
u AS (SELECT user_id, CASE WHEN len(r) = 0 AND user_id > min(user_id) FILTER (WHERE len(r) = 0) OVER (PARTITION BY k) THEN ['unique'] ELSE r END AS rules FROM a),
l AS (SELECT log_id, list_filter([
    CASE WHEN user_id NOT IN (SELECT user_id FROM u WHERE len(rules) = 0) THEN 'foreign_key' END,
    CASE WHEN length(ip_address) > 45 OR length(email) > 255 THEN 'length' END,
    CASE WHEN user_id IS NULL OR ip_address IS NULL OR email IS NULL OR attempted_at IS NULL OR is_success IS NULL THEN 'not_null' END], lambda x: x IS NOT NULL) AS rules
  FROM (SELECT DISTINCT * FROM login_logs))
SELECT 'accounts' AS table_name, user_id AS row_id, rules FROM u WHERE len(rules) > 0
UNION ALL SELECT 'login_logs', log_id, rules FROM l WHERE len(rules) > 0
