-- Per month and channel over the six months to the as-of day: 24-hour conversion within the month, cost and change in cost per converted user.
WITH st AS (
  SELECT DISTINCT touch_id, CASE WHEN regexp_full_match(trim(user_id), '[0-9]+') THEN TRY_CAST(trim(user_id) AS BIGINT) END AS uid,
         channel, sent_at, is_delivered, strftime(sent_at, '%Y-%m') AS month
  FROM touches WHERE split_part(journey_name, '-', 8) = 'advance' AND lower(journey_name) NOT LIKE '%tutorial%'
    AND sent_at >= TIMESTAMP '2026-01-01' AND sent_at < TIMESTAMP '2026-06-20'
), paid AS (
  SELECT DISTINCT txn_id, user_id, created_at, strftime(created_at, '%Y-%m') AS month FROM advances
  WHERE status = 'FINISH' AND created_at >= TIMESTAMP '2026-01-01' AND created_at < TIMESTAMP '2026-06-20'
), conv AS (
  SELECT s.month, s.channel, COUNT(DISTINCT s.uid) AS converted
  FROM st s JOIN paid p ON p.user_id = s.uid AND p.month = s.month
   AND p.created_at > s.sent_at AND p.created_at <= s.sent_at + INTERVAL 24 HOUR
  GROUP BY s.month, s.channel
), sent AS (
  SELECT month, channel, COUNT(*) AS sent, COUNT(*) FILTER (WHERE is_delivered) AS delivered FROM st GROUP BY month, channel
), cc AS (
  SELECT s.month, s.channel, s.sent, s.delivered, COALESCE(c.converted, 0) AS converted,
         ROUND(CAST(COALESCE(c.converted, 0) AS DOUBLE) * 100 / s.sent, 2) AS rate_pct
  FROM sent s LEFT JOIN conv c ON c.month = s.month AND c.channel IS NOT DISTINCT FROM s.channel
), priced AS (
  SELECT cc.*, COALESCE(CAST(p.unit_price AS DOUBLE) * CASE p.basis WHEN 'sent' THEN cc.sent WHEN 'delivered' THEN cc.delivered END, 0) AS cost
  FROM cc LEFT JOIN prices p ON upper(trim(p.channel)) = upper(trim(cc.channel))
), c2 AS (
  SELECT *, COALESCE(cost / NULLIF(converted, 0), 0) AS cac FROM priced
)
SELECT month, channel, sent, delivered, converted, rate_pct, cost, cac,
       CASE WHEN prev_cac <> 0 THEN (cac - prev_cac) / prev_cac * 100 END AS cac_change_pct
FROM (SELECT *, CASE WHEN strptime(LAG(month) OVER w, '%Y-%m') + INTERVAL 1 MONTH = strptime(month, '%Y-%m') THEN LAG(cac) OVER w END AS prev_cac FROM c2 WINDOW w AS (PARTITION BY channel ORDER BY month))
