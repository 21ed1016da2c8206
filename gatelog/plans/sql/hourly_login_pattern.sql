WITH g AS (SELECT CAST(w AS INTEGER) AS weekday, CAST(h AS INTEGER) AS hour FROM range(1, 8) t(w), range(0, 24) u(h)),
c AS (SELECT CAST(isodow(attempted_at) AS INTEGER) AS weekday, CAST(hour(attempted_at) AS INTEGER) AS hour, count(*) AS attempts,
        count(*) FILTER (WHERE NOT is_success) AS failures FROM (SELECT DISTINCT * FROM login_logs) GROUP BY 1, 2)
SELECT g.weekday, g.hour, coalesce(c.attempts, 0) AS attempts, coalesce(c.failures, 0) AS failures
FROM g LEFT JOIN c USING (weekday, hour)
