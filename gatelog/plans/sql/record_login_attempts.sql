WITH a AS (SELECT DISTINCT * FROM login_attempts),
o AS (SELECT rtrim(lower(email)) AS k,
             arg_min({'user_id': user_id, 'password_hash': password_hash, 'salt': salt, 'is_locked_out': is_locked_out,
                      'is_verified': is_verified, 'is_active': is_active, 'valid_to': valid_to}, user_id) AS acc
      FROM accounts WHERE email IS NOT NULL GROUP BY 1),
j AS (SELECT a.*, o.acc FROM a LEFT JOIN o ON o.k = ltrim(rtrim(lower(a.email)))),
v AS (SELECT *, CASE WHEN acc IS NULL THEN 'unknown'
                     WHEN coalesce(length(ip_address) > 45, false) OR coalesce(length(email) > 255, false) THEN 'rejected'
                     ELSE 'logged' END AS outcome FROM j)
SELECT seq, outcome,
  CASE WHEN outcome = 'logged' THEN CAST(row_number() OVER (PARTITION BY outcome = 'logged' ORDER BY seq) AS BIGINT) END AS log_id,
  CASE WHEN outcome = 'logged' THEN acc.user_id END AS user_id, ip_address, email, attempted_at,
  CASE WHEN outcome = 'logged' THEN coalesce(secret IS NOT NULL AND sha256(secret || acc.salt) = acc.password_hash
       AND NOT coalesce(acc.is_locked_out, false) AND coalesce(acc.is_verified, false) AND coalesce(acc.is_active, false)
       AND (acc.valid_to IS NULL OR acc.valid_to > attempted_at), false) END AS is_success
FROM v
