WITH c AS (SELECT user_id, date_trunc('month', created_at)::DATE AS cohort_month FROM accounts WHERE created_at IS NOT NULL),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
m AS (SELECT DISTINCT date_trunc('month', attempted_at)::DATE AS activity_month FROM login_logs),
act AS (SELECT DISTINCT user_id, date_trunc('month', attempted_at)::DATE AS activity_month FROM login_logs WHERE is_success)
SELECT sz.cohort_month, m.activity_month, sz.cohort_size,
  (SELECT count(*) FROM act JOIN c USING (user_id) WHERE c.cohort_month = sz.cohort_month AND act.activity_month = m.activity_month) AS active_users,
  (SELECT count(*) FROM act JOIN c USING (user_id) WHERE c.cohort_month = sz.cohort_month AND act.activity_month = m.activity_month) / sz.cohort_size AS share
FROM sz JOIN m ON m.activity_month >= sz.cohort_month
