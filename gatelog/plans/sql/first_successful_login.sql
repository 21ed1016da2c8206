WITH f AS (SELECT user_id, min(attempted_at) AS first_success_at FROM login_logs WHERE is_success GROUP BY user_id)
SELECT a.user_id, a.created_at, f.first_success_at,
  epoch_us(f.first_success_at - a.created_at) / 3600000000.0 AS hours_to_first_success
FROM accounts a LEFT JOIN f USING (user_id)
