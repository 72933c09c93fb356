-- Per month of first paid advance (cohorts from 2025-06 to 2026-06, as of 2026-06-28): users with a paid advance in each later month.
WITH paid AS (SELECT DISTINCT txn_id, user_id, created_at FROM advances WHERE status = 'FINISH' AND user_id IS NOT NULL),
firsts AS (SELECT user_id, MIN(created_at) AS first_at FROM paid GROUP BY user_id),
cohort AS (
  SELECT user_id, date_trunc('month', first_at) AS cohort FROM firsts
  WHERE first_at >= TIMESTAMP '2025-06-01' AND first_at < TIMESTAMP '2026-06-29'
), active AS (
  SELECT DISTINCT user_id, date_trunc('month', created_at) AS month FROM paid
  WHERE created_at >= TIMESTAMP '2025-06-01' AND created_at < TIMESTAMP '2026-06-29'
), counts AS (
  SELECT strftime(c.cohort, '%Y-%m') AS cohort, CAST(date_diff('month', c.cohort, a.month) AS INTEGER) AS months_after,
         COUNT(*) AS users
  FROM cohort c JOIN active a ON a.user_id = c.user_id AND a.month >= c.cohort GROUP BY 1, 2
), sizes AS (SELECT strftime(cohort, '%Y-%m') AS cohort, COUNT(*) AS cohort_users FROM cohort GROUP BY 1)
SELECT k.cohort, k.months_after, s.cohort_users, k.users, ROUND(k.users * 100.0 / s.cohort_users, 1) AS retention_pct
FROM counts k JOIN sizes s ON s.cohort = k.cohort
