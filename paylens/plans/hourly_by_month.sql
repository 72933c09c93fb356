-- Paid advances by month and hour of day.
WITH paid AS (SELECT DISTINCT * FROM advances WHERE status = 'FINISH')
SELECT strftime(created_at, '%Y-%m') AS month, CAST(hour(created_at) AS INTEGER) AS hour, COUNT(*) AS txns
FROM paid GROUP BY 1, 2
