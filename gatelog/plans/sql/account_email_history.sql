WITH v AS (
  SELECT user_id, 0 AS version, email, CAST(NULL AS BIGINT) AS seq, CAST(NULL AS TIMESTAMP) AS valid_from FROM accounts
  UNION ALL
  SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY changed_at, seq) AS INTEGER), email, seq, changed_at
  FROM (SELECT DISTINCT * FROM account_changes) c
  WHERE email IS NOT NULL AND user_id IN (SELECT user_id FROM accounts))
SELECT user_id, CAST(version AS INTEGER) AS version, email, seq, valid_from,
       lead(valid_from) OVER (PARTITION BY user_id ORDER BY version) AS valid_to
FROM v
