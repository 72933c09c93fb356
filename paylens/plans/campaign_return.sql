-- Per journey: messages, their cost, and the paid advances whose last message was one of its own.
WITH st AS (
  SELECT DISTINCT touch_id, journey_name, CASE WHEN regexp_full_match(trim(user_id), '[0-9]+') THEN TRY_CAST(trim(user_id) AS BIGINT) END AS uid, channel, sent_at, is_delivered
  FROM touches WHERE split_part(journey_name, '-', 8) = 'advance' AND lower(journey_name) NOT LIKE '%tutorial%'
), paid AS (SELECT DISTINCT txn_id, user_id, created_at, amount FROM advances WHERE status = 'FINISH' AND user_id IS NOT NULL
), ev AS (SELECT user_id, created_at, SUM(amount) AS amount FROM paid GROUP BY 1, 2
), firsts AS (SELECT user_id, MIN(created_at) AS first_at FROM paid GROUP BY 1
), credited AS (
  SELECT e.*, s.journey_name, f.first_at FROM ev e JOIN firsts f ON f.user_id = e.user_id
  JOIN st s ON s.uid = e.user_id AND s.sent_at <= e.created_at AND s.sent_at > e.created_at - INTERVAL 7 DAY
  QUALIFY ROW_NUMBER() OVER (PARTITION BY e.user_id, e.created_at ORDER BY s.sent_at DESC, s.channel NULLS LAST, s.touch_id) = 1
), won AS (
  SELECT journey_name, COUNT(*) AS conversions, COUNT(DISTINCT user_id) AS users,
         COUNT(*) FILTER (WHERE created_at = first_at) AS first_conversions, SUM(amount) AS volume FROM credited GROUP BY 1
), sent AS (
  SELECT s.journey_name, COUNT(*) AS sent, COUNT(*) FILTER (WHERE is_delivered) AS delivered,
         SUM(CASE WHEN p.basis = 'sent' OR (p.basis = 'delivered' AND is_delivered) THEN CAST(p.unit_price AS DOUBLE) ELSE 0 END) AS cost
  FROM st s LEFT JOIN prices p ON upper(trim(p.channel)) = upper(trim(s.channel)) GROUP BY 1
)
SELECT s.journey_name, s.sent, s.delivered, s.cost, COALESCE(w.conversions, 0) AS conversions, COALESCE(w.users, 0) AS users,
       COALESCE(w.first_conversions, 0) AS first_conversions, CAST(COALESCE(w.volume, 0) AS DECIMAL(28,2)) AS volume,
       COALESCE(s.cost / NULLIF(w.users, 0), 0) AS cac
FROM sent s LEFT JOIN won w ON w.journey_name = s.journey_name
