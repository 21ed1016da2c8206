WITH v AS (
  SELECT user_id, 0 AS version, email, CAST(NULL AS TIMESTAMP) AS valid_from FROM accounts
  UNION ALL
  SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY changed_at, seq), email, changed_at
  FROM (SELECT DISTINCT * FROM account_changes) c
  WHERE email IS NOT NULL AND user_id IN (SELECT user_id FROM accounts)),
l AS (SELECT DISTINCT * FROM login_logs WHERE user_id IN (SELECT user_id FROM accounts)),
m AS (
  SELECT l.log_id, l.user_id, l.email AS typed, v.email AS email_at_time,
         row_number() OVER (PARTITION BY l.log_id ORDER BY v.version DESC) AS rn
  FROM l JOIN v ON v.user_id = l.user_id AND (v.valid_from IS NULL OR v.valid_from <= l.attempted_at))
SELECT log_id, user_id, email_at_time,
  lower(trim(typed, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = lower(trim(email_at_time, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS matches
FROM m WHERE rn = 1
