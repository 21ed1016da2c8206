WITH s AS (SELECT DISTINCT * FROM signups)
SELECT seq, 'is_verified' AS column_name, is_verified AS value FROM s
WHERE is_verified IS NOT NULL AND lower(trim(is_verified, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) NOT IN ('1', 'true', '0', 'false')
UNION ALL
SELECT seq, 'verification_token', verification_token FROM s
WHERE verification_token IS NOT NULL
  AND NOT regexp_full_match(regexp_replace(trim(verification_token, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^\{(.*)\}$', '\1'), '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
