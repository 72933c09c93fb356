-- Per user: first paid advance time and the number of advances at that instant.
WITH paid AS (SELECT DISTINCT * FROM advances WHERE status = 'FINISH' AND user_id IS NOT NULL),
f AS (SELECT user_id, MIN(created_at) AS first_at FROM paid GROUP BY user_id)
SELECT f.user_id, f.first_at, COUNT(DISTINCT p.txn_id) AS at_first
FROM f JOIN paid p ON p.user_id = f.user_id AND p.created_at = f.first_at
GROUP BY f.user_id, f.first_at
