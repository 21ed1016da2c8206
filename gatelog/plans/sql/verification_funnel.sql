WITH u AS (SELECT DISTINCT user_id FROM login_logs WHERE is_success AND user_id IS NOT NULL),
a AS (SELECT date_trunc('month', created_at)::DATE AS cohort_month, coalesce(is_verified, false) AS ver,
             user_id IN (SELECT user_id FROM u) AS used
      FROM accounts WHERE created_at IS NOT NULL)
SELECT cohort_month, count(*) AS accounts, count(*) FILTER (WHERE ver) AS verified,
  count(*) FILTER (WHERE used) AS logged_in, count(*) FILTER (WHERE ver AND used) AS verified_logged_in,
  (count(*) FILTER (WHERE used)) / count(*) AS logged_in_share
FROM a GROUP BY cohort_month
