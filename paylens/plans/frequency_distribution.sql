-- Users of the rolling year by number of paid advances, with the mean count per bucket.
WITH prof AS (
  SELECT user_id, COUNT(*) AS n, CAST(DATE '2026-06-28' - CAST(MAX(created_at) AS DATE) AS INTEGER) AS days_since_last,
         AVG(CAST(amount AS DOUBLE)) AS mean_amount, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS volume
  FROM (SELECT DISTINCT * FROM advances WHERE status = 'FINISH'
          AND created_at >= TIMESTAMP '2025-06-28' AND created_at < TIMESTAMP '2026-06-29')
  WHERE user_id IS NOT NULL GROUP BY user_id
), b AS (
  SELECT n, CASE WHEN n <= 1 THEN 1 WHEN n <= 3 THEN 2 WHEN n <= 6 THEN 3 WHEN n <= 12 THEN 4 ELSE 5 END AS ordinal FROM prof
)
SELECT (['1', '2-3', '4-6', '7-12', '13+'])[ordinal] AS bucket, CAST(ordinal AS INTEGER) AS ordinal,
       COUNT(*) AS users, ROUND(AVG(n), 1) AS mean_n
FROM b GROUP BY ordinal
