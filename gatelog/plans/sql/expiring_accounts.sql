SELECT user_id, email, valid_to,
  CAST(floor(epoch_us(valid_to - TIMESTAMP '2026-07-01 00:00:00') / 86400000000.0) AS INTEGER) AS days_left
FROM accounts
WHERE valid_to > TIMESTAMP '2026-07-01 00:00:00'
  AND valid_to <= TIMESTAMP '2026-07-01 00:00:00' + INTERVAL 30 DAY
