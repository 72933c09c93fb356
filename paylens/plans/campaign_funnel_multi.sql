-- The 24-hour funnel for each of the five activities with most messages.
WITH acts AS (SELECT activity_name FROM touches GROUP BY 1 ORDER BY COUNT(*) DESC, activity_name LIMIT 5
), seg AS (
  SELECT c.company_id,
         CASE WHEN c.account_id IS NULL OR c.account_id = 1 OR a.account_id IS NULL THEN 'pension'
              WHEN c.account_id BETWEEN 2 AND 8 THEN 'group'
              WHEN c.sector = 'public' THEN 'public' ELSE 'private' END AS segment
  FROM companies c LEFT JOIN (SELECT DISTINCT account_id FROM accounts) a ON a.account_id = c.account_id
), useg AS (
  SELECT m.user_id, COALESCE(s.segment, 'pension') AS segment FROM members m LEFT JOIN seg s ON s.company_id = m.company_id
  WHERE m.user_id IS NOT NULL
), s AS (
  SELECT DISTINCT touch_id, activity_name, CASE WHEN regexp_full_match(trim(user_id), '[0-9]+') THEN TRY_CAST(trim(user_id) AS BIGINT) END AS uid, channel, sent_at, is_delivered, is_opened, is_clicked
  FROM touches WHERE activity_name IN (SELECT activity_name FROM acts)
), s2 AS (SELECT * FROM s WHERE uid IS NOT NULL
), paid AS (SELECT DISTINCT txn_id, user_id, created_at FROM advances WHERE status = 'FINISH'
), firsts AS (SELECT user_id, MIN(created_at) AS first_at FROM paid WHERE user_id IS NOT NULL GROUP BY user_id
), conv AS (
  SELECT DISTINCT s2.activity_name, s2.uid FROM s2 JOIN paid p
    ON p.user_id = s2.uid AND p.created_at > s2.sent_at AND p.created_at <= s2.sent_at + INTERVAL 24 HOUR
), ft AS (SELECT activity_name, uid, MIN(sent_at) AS first_touch FROM s2 GROUP BY 1, 2
), kinds AS (
  SELECT c.activity_name, c.uid, CASE WHEN f.first_at >= ft.first_touch THEN 'new' ELSE 'repeat' END AS kind
  FROM conv c JOIN ft ON ft.activity_name = c.activity_name AND ft.uid = c.uid LEFT JOIN firsts f ON f.user_id = c.uid
), r AS (
  SELECT s2.activity_name, COALESCE(u.segment, 'unlinked') AS segment, s2.channel, s2.uid,
         s2.is_delivered, s2.is_opened, s2.is_clicked, k.kind
  FROM s2 LEFT JOIN useg u ON u.user_id = s2.uid
  LEFT JOIN kinds k ON k.activity_name = s2.activity_name AND k.uid = s2.uid
)
SELECT activity_name, segment, channel, COUNT(DISTINCT uid) AS sent,
       COUNT(DISTINCT uid) FILTER (WHERE is_delivered) AS delivered,
       COUNT(DISTINCT uid) FILTER (WHERE is_opened) AS opened,
       COUNT(DISTINCT uid) FILTER (WHERE is_clicked) AS clicked,
       COUNT(DISTINCT uid) FILTER (WHERE kind IS NOT NULL) AS converted_users,
       COUNT(DISTINCT uid) FILTER (WHERE kind = 'new') AS new_users,
       COUNT(DISTINCT uid) FILTER (WHERE kind = 'repeat') AS repeat_users
FROM r GROUP BY activity_name, segment, channel
