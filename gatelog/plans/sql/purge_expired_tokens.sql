SELECT user_id, CASE WHEN is_verified THEN 'verified' ELSE 'expired' END AS reason FROM accounts
WHERE verification_token IS NOT NULL
  AND (coalesce(is_verified, false) OR verification_token_expiry IS NULL OR verification_token_expiry <= TIMESTAMP '2026-07-01 00:00:00')
