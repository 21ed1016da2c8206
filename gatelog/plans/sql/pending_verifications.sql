SELECT user_id,
  CASE WHEN NOT coalesce(regexp_full_match(regexp_replace(trim(verification_token, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^\{(.*)\}$', '\1'),
                    '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'), false) THEN 'no_token'
       WHEN verification_token_expiry > TIMESTAMP '2026-07-01 00:00:00' THEN 'live'
       ELSE 'expired' END AS state,
  verification_token_expiry
FROM accounts WHERE NOT coalesce(is_verified, false)
