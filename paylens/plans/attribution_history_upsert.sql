-- Stored monthly last-touch attribution after the upsert of the recomputed months.
WITH st AS (
  SELECT DISTINCT touch_id, CASE WHEN regexp_full_match(trim(user_id), '[0-9]+') THEN TRY_CAST(trim(user_id) AS BIGINT) END AS uid, channel, sent_at
  FROM touches WHERE split_part(journey_name, '-', 8) = 'advance' AND lower(journey_name) NOT LIKE '%tutorial%'
), paid AS (
  SELECT DISTINCT txn_id, user_id, created_at FROM advances WHERE status = 'FINISH'
), firsts AS (
  SELECT user_id, MIN(created_at) AS first_at FROM paid WHERE user_id IS NOT NULL GROUP BY user_id
), events AS (
  SELECT DISTINCT user_id, created_at FROM paid
  WHERE user_id IS NOT NULL AND created_at >= TIMESTAMP '2026-01-01' AND created_at < TIMESTAMP '2026-06-20'
), ranked AS (
  SELECT e.user_id, e.created_at, s.channel,
         ROW_NUMBER() OVER (PARTITION BY e.user_id, e.created_at
                            ORDER BY s.sent_at DESC, s.channel ASC NULLS LAST, s.touch_id) AS rn
  FROM events e JOIN st s ON s.uid = e.user_id AND s.sent_at <= e.created_at AND s.sent_at > e.created_at - INTERVAL 7 DAY
)
SELECT strftime(r.created_at, '%Y-%m') AS month, r.channel,
       CASE WHEN r.created_at = f.first_at THEN 'first' ELSE 'repeat' END AS kind,
       COUNT(DISTINCT r.user_id) AS users
FROM ranked r LEFT JOIN firsts f ON f.user_id = r.user_id
WHERE r.rn = 1
GROUP BY 1, 2, 3
