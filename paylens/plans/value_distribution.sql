-- Paid advances of the rolling year by amount bucket: count, users and average ticket.
WITH paid AS (
  SELECT DISTINCT * FROM advances WHERE status = 'FINISH'
    AND created_at >= TIMESTAMP '2025-06-28' AND created_at < TIMESTAMP '2026-06-29'
), b AS (
  SELECT user_id, amount,
         CASE WHEN amount < 200 THEN 1 WHEN amount < 500 THEN 2 WHEN amount < 1000 THEN 3
              WHEN amount < 2000 THEN 4 WHEN amount < 5000 THEN 5 ELSE 6 END AS ordinal
  FROM paid
)
SELECT (['<200', '200-499', '500-999', '1000-1999', '2000-4999', '5000+'])[ordinal] AS bucket,
       CAST(ordinal AS INTEGER) AS ordinal, COUNT(*) AS txns, COUNT(DISTINCT user_id) AS users,
       ROUND(AVG(CAST(amount AS DOUBLE)), 2) AS ticket
FROM b GROUP BY ordinal
