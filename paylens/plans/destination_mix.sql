-- Paid volume in millions per month (2025-05 to 2026-06) and payout destination.
WITH paid AS (
  SELECT DISTINCT * FROM advances WHERE status = 'FINISH'
    AND created_at >= TIMESTAMP '2025-05-01' AND created_at < TIMESTAMP '2026-06-29'
    AND destination IN ('WALLETS', 'PIX', 'BENEFITS', 'INSS_CARD')
)
SELECT strftime(created_at, '%Y-%m') AS month,
       ROUND(CAST(COALESCE(SUM(amount) FILTER (WHERE destination = 'WALLETS'), 0) AS DOUBLE) / 1000000, 2) AS "WALLETS",
       ROUND(CAST(COALESCE(SUM(amount) FILTER (WHERE destination = 'PIX'), 0) AS DOUBLE) / 1000000, 2) AS "PIX",
       ROUND(CAST(COALESCE(SUM(amount) FILTER (WHERE destination = 'BENEFITS'), 0) AS DOUBLE) / 1000000, 2) AS "BENEFITS",
       ROUND(CAST(COALESCE(SUM(amount) FILTER (WHERE destination = 'INSS_CARD'), 0) AS DOUBLE) / 1000000, 2) AS "INSS_CARD"
FROM paid GROUP BY 1
