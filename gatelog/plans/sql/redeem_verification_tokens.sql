WITH h AS (SELECT user_id, lower(regexp_replace(trim(verification_token, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^\{(.*)\}$', '\1')) AS tok,
                  verification_token_expiry AS exp
           FROM accounts WHERE verification_token IS NOT NULL),
h2 AS (SELECT * FROM h WHERE regexp_full_match(tok, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')),
r AS (SELECT lower(regexp_replace(trim(token, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^\{(.*)\}$', '\1')) AS tok, redeemed_at
      FROM token_redemptions WHERE token IS NOT NULL),
v AS (SELECT h2.user_id,
        CASE WHEN (SELECT count(*) FROM h2 x WHERE x.tok = h2.tok) > 1 THEN 'ambiguous'
             WHEN EXISTS (SELECT 1 FROM r WHERE r.tok = h2.tok AND r.redeemed_at < h2.exp) THEN 'redeemed'
             WHEN EXISTS (SELECT 1 FROM r WHERE r.tok = h2.tok) THEN 'expired'
             ELSE 'pending' END AS outcome,
        (SELECT min(redeemed_at) FROM r WHERE r.tok = h2.tok AND r.redeemed_at < h2.exp) AS first_ok
      FROM h2)
SELECT user_id, outcome, CASE WHEN outcome = 'redeemed' THEN first_ok END AS redeemed_at FROM v
