WITH c AS (SELECT DISTINCT * FROM account_changes),
le AS (SELECT user_id, email AS new_email FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, seq DESC) AS rn FROM c WHERE email IS NOT NULL) WHERE rn = 1),
lp AS (SELECT user_id, phone_number AS new_phone FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, seq DESC) AS rn FROM c WHERE phone_number IS NOT NULL) WHERE rn = 1),
u AS (SELECT user_id, max(changed_at) AS last_changed_at FROM c GROUP BY user_id),
j AS (SELECT u.user_id, le.new_email, u.last_changed_at, a.user_id IS NOT NULL AS known,
             a.email AS old_email, a.phone_number AS old_phone, a.updated_at AS old_updated,
             coalesce(le.new_email, a.email) AS e, coalesce(lp.new_phone, a.phone_number) AS p
      FROM u LEFT JOIN le USING (user_id) LEFT JOIN lp USING (user_id) LEFT JOIN accounts a ON a.user_id = u.user_id),
keys AS (SELECT rtrim(lower(email)) AS k, user_id FROM accounts WHERE email IS NOT NULL
         UNION ALL SELECT rtrim(lower(new_email)), user_id FROM j WHERE new_email IS NOT NULL),
v AS (SELECT j.*, CASE WHEN NOT known THEN 'unknown_user'
                       WHEN coalesce(length(e) > 255, false) OR coalesce(length(p) > 20, false)
                         OR EXISTS (SELECT 1 FROM keys WHERE keys.k = rtrim(lower(j.e)) AND keys.user_id <> j.user_id) THEN 'rejected'
                       ELSE 'applied' END AS outcome FROM j)
SELECT user_id, outcome,
  CASE WHEN outcome = 'applied' THEN e ELSE old_email END AS email,
  CASE WHEN outcome = 'applied' THEN p ELSE old_phone END AS phone_number,
  CASE WHEN outcome = 'applied' THEN last_changed_at ELSE old_updated END AS updated_at
FROM v
