-- Paid advances per month for the as-of month (2026-06-28) and the twelve before.
SELECT strftime(created_at, '%Y-%m') AS month, COUNT(DISTINCT user_id) AS users, COUNT(*) AS txns,
       ROUND(CAST(COALESCE(SUM(amount), 0) AS DOUBLE) / 1000000, 1) AS volume_mm,
       COALESCE(ROUND(CAST(SUM(amount) AS DOUBLE) / COUNT(*), 0), 0) AS ticket
FROM (SELECT DISTINCT * FROM advances WHERE status = 'FINISH'
        AND created_at >= TIMESTAMP '2025-06-01' AND created_at < TIMESTAMP '2026-06-29')
GROUP BY 1
