SELECT user_id,
  CASE WHEN coalesce(is_locked_out, false) THEN 'locked'
       WHEN valid_to IS NOT NULL AND valid_to <= TIMESTAMP '2026-07-01 00:00:00' THEN 'expired'
       WHEN NOT coalesce(is_verified, false) THEN 'unverified'
       WHEN NOT coalesce(is_active, false) THEN 'inactive'
       ELSE 'active' END AS status
FROM accounts
