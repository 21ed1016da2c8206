WITH l AS (SELECT DISTINCT * FROM login_logs),
r AS (
  SELECT log_id, list_sort(list_filter([
    CASE WHEN log_id IS NULL OR user_id IS NULL OR ip_address IS NULL OR email IS NULL OR attempted_at IS NULL OR is_success IS NULL
         THEN 'not_null' END,
    CASE WHEN coalesce(length(ip_address) > 45, false) OR coalesce(length(email) > 255, false) THEN 'length' END,
    CASE WHEN user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM accounts) THEN 'foreign_key' END],
    lambda x: x IS NOT NULL)) AS rules
  FROM l)
SELECT log_id, CASE WHEN len(rules) = 0 THEN 'accepted' ELSE 'rejected' END AS outcome, rules FROM r
