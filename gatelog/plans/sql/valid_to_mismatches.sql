SELECT user_id, created_at, valid_to, created_at + INTERVAL 6 MONTH AS expected_valid_to
FROM accounts WHERE valid_to IS DISTINCT FROM created_at + INTERVAL 6 MONTH
