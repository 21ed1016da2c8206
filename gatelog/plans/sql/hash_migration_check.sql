SELECT user_id, count(DISTINCT secret) AS secrets_tried, max(length(password_hash)) AS hash_length
FROM known_secrets JOIN accounts USING (user_id)
WHERE secret IS NOT NULL
GROUP BY user_id
HAVING NOT bool_or(coalesce(sha256(secret || salt) = password_hash, false))
