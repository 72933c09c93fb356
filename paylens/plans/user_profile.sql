-- Per user over the rolling year to 2026-06-28: advances, days since the last, mean amount, volume.
WITH prof AS (
  SELECT user_id, COUNT(*) AS n, CAST(DATE '2026-06-28' - CAST(MAX(created_at) AS DATE) AS INTEGER) AS days_since_last,
         AVG(CAST(amount AS DOUBLE)) AS mean_amount, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS volume
  FROM (SELECT DISTINCT * FROM advances WHERE status = 'FINISH'
          AND created_at >= TIMESTAMP '2025-06-28' AND created_at < TIMESTAMP '2026-06-29')
  WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT user_id, n, days_since_last, mean_amount, volume FROM prof
