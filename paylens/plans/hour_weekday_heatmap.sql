-- Paid advances by weekday (0 = Monday) and hour: count and volume.
WITH paid AS (SELECT DISTINCT * FROM advances WHERE status = 'FINISH')
SELECT CAST(isodow(created_at) - 1 AS INTEGER) AS weekday, CAST(hour(created_at) AS INTEGER) AS hour,
       COUNT(*) AS txns, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS volume
FROM paid GROUP BY 1, 2
