WITH w(column_name, max_length) AS (VALUES ('email', 255), ('password_hash', 128), ('salt', 50),
  ('first_name', 50), ('last_name', 50), ('role', 1), ('phone_number', 20), ('address', 255),
  ('postal_code', 10), ('city', 50), ('country', 60)),
v AS (UNPIVOT (SELECT user_id, email, password_hash, salt, first_name, last_name, role, phone_number, address, postal_code, city, country FROM accounts)
      ON email, password_hash, salt, first_name, last_name, role, phone_number, address, postal_code, city, country
      INTO NAME column_name VALUE val)
SELECT user_id, column_name, CAST(length(val) AS INTEGER) AS value_length, CAST(max_length AS INTEGER) AS max_length
FROM v JOIN w USING (column_name) WHERE length(val) > max_length
