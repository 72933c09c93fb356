-- Users converting within 24 hours of a message of the top journey, new or repeat.
WITH j AS (SELECT journey_name FROM touches GROUP BY journey_name ORDER BY COUNT(*) DESC, journey_name LIMIT 1), sel AS (
  SELECT DISTINCT touch_id, CASE WHEN regexp_full_match(trim(user_id), '[0-9]+') THEN TRY_CAST(trim(user_id) AS BIGINT) END AS uid, channel, sent_at, is_delivered, is_opened, is_clicked
  FROM touches WHERE journey_name = (SELECT journey_name FROM j)
), s AS (SELECT * FROM sel WHERE uid IS NOT NULL
), paid AS (SELECT DISTINCT txn_id, user_id, created_at FROM advances WHERE status = 'FINISH'
), firsts AS (SELECT user_id, MIN(created_at) AS first_at FROM paid WHERE user_id IS NOT NULL GROUP BY user_id
), pairs AS (
  SELECT s.uid, s.touch_id, p.txn_id FROM s JOIN paid p
    ON p.user_id = s.uid AND p.created_at > s.sent_at AND p.created_at <= s.sent_at + INTERVAL 24 HOUR
), conv AS (SELECT uid, COUNT(*) AS npairs, COUNT(DISTINCT txn_id) AS nadv FROM pairs GROUP BY uid
), ft AS (SELECT uid, MIN(sent_at) AS first_touch FROM s GROUP BY uid
), kinds AS (
  SELECT c.uid, c.npairs, c.nadv, ft.first_touch, f.first_at,
         CASE WHEN f.first_at >= ft.first_touch THEN 'new' ELSE 'repeat' END AS kind
  FROM conv c JOIN ft ON ft.uid = c.uid LEFT JOIN firsts f ON f.user_id = c.uid
)
SELECT uid AS user_id, first_touch, first_at AS first_advance, kind FROM kinds
