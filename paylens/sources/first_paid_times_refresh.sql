-- Each user's first paid advance over all loaded rows.
SELECT user_id, MIN(created_at) AS first_at FROM advances
WHERE status = 'FINISH' AND user_id IS NOT NULL GROUP BY user_id
