-- Users of the rolling year by days since their last paid advance, with frequency and ticket means.
WITH prof AS (
  SELECT user_id, COUNT(*) AS n, CAST(DATE '2026-06-28' - CAST(MAX(created_at) AS DATE) AS INTEGER) AS days_since_last,
         AVG(CAST(amount AS DOUBLE)) AS mean_amount, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS volume
  FROM (SELECT DISTINCT * FROM advances WHERE status = 'FINISH'
          AND created_at >= TIMESTAMP '2025-06-28' AND created_at < TIMESTAMP '2026-06-29')
  WHERE user_id IS NOT NULL GROUP BY user_id
), b AS (
  SELECT *, CASE WHEN days_since_last <= 30 THEN 1 WHEN days_since_last <= 60 THEN 2 WHEN days_since_last <= 90 THEN 3
                 WHEN days_since_last <= 180 THEN 4 WHEN days_since_last <= 365 THEN 5 ELSE 6 END AS ordinal
  FROM prof
)
SELECT (['0-30', '31-60', '61-90', '91-180', '181-365', '366+'])[ordinal] AS bucket, CAST(ordinal AS INTEGER) AS ordinal,
       COUNT(*) AS users, ROUND(AVG(CAST(n AS DOUBLE) / 12 * 100), 1) AS monthly_frequency_pct,
       ROUND(AVG(mean_amount), 2) AS mean_ticket
FROM b GROUP BY ordinal
