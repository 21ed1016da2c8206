WITH t AS (
  SELECT user_id, lower(regexp_replace(trim(verification_token, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^\{(.*)\}$', '\1')) AS token
  FROM accounts WHERE verification_token IS NOT NULL)
SELECT token, count(*) AS holders, list_sort(list(user_id)) AS user_ids FROM t
WHERE regexp_full_match(token, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
GROUP BY token HAVING count(*) >= 2
