SELECT user_id, column_name FROM (
  SELECT user_id, 'email' AS column_name FROM accounts WHERE email IS NULL
  UNION ALL SELECT user_id, 'password_hash' FROM accounts WHERE password_hash IS NULL
  UNION ALL SELECT user_id, 'salt' FROM accounts WHERE salt IS NULL
  UNION ALL SELECT user_id, 'first_name' FROM accounts WHERE first_name IS NULL
  UNION ALL SELECT user_id, 'last_name' FROM accounts WHERE last_name IS NULL
  UNION ALL SELECT user_id, 'role' FROM accounts WHERE role IS NULL)
