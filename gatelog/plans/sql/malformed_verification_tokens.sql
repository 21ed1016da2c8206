SELECT user_id, verification_token FROM accounts
WHERE verification_token IS NOT NULL
  AND NOT regexp_full_match(regexp_replace(trim(verification_token, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^\{(.*)\}$', '\1'),
                            '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
