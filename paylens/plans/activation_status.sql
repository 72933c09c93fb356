-- Per account: first paid advance on the opening day, later, or never.
WITH f AS (SELECT user_id, CAST(MIN(created_at) AS DATE) AS first_day FROM advances
           WHERE status = 'FINISH' AND user_id IS NOT NULL GROUP BY user_id)
SELECT u.user_id, CAST(u.opened_at AS DATE) AS opened_day, f.first_day,
       CASE WHEN f.first_day = CAST(u.opened_at AS DATE) THEN 'same_day'
            WHEN f.first_day > CAST(u.opened_at AS DATE) THEN 'later' ELSE 'never' END AS status
FROM app_users u LEFT JOIN f ON f.user_id = u.user_id
