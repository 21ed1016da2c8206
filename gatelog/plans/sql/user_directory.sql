SELECT user_id, first_name, last_name, email, phone_number, address, postal_code, city, country
FROM accounts WHERE role = 'A'
