SELECT user_id,
  CASE WHEN user_id NOT IN (SELECT user_id FROM accounts) THEN 'not_found'
       WHEN user_id IN (SELECT user_id FROM login_logs WHERE user_id IS NOT NULL) THEN 'blocked'
       ELSE 'deleted' END AS outcome
FROM (SELECT DISTINCT user_id FROM delete_requests)
