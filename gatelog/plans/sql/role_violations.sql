SELECT user_id, role FROM accounts WHERE role IS NOT NULL AND role NOT IN ('A', 'C')
