-- Totals over channels: messages, converted users, cost, blended cost per user and rate.
WITH st AS (
  SELECT DISTINCT touch_id, CASE WHEN regexp_full_match(trim(user_id), '[0-9]+') THEN TRY_CAST(trim(user_id) AS BIGINT) END AS uid, channel, sent_at, is_delivered
  FROM touches WHERE split_part(journey_name, '-', 8) = 'advance' AND lower(journey_name) NOT LIKE '%tutorial%'
    AND sent_at >= TIMESTAMP '2026-06-01' AND sent_at < TIMESTAMP '2026-06-20'
), paid AS (
  SELECT DISTINCT txn_id, user_id, created_at FROM advances
  WHERE status = 'FINISH' AND created_at >= TIMESTAMP '2026-06-01' AND created_at < TIMESTAMP '2026-06-20'
), conv AS (
  SELECT s.channel, COUNT(DISTINCT s.uid) AS converted
  FROM st s JOIN paid p ON p.user_id = s.uid AND p.created_at > s.sent_at AND p.created_at <= s.sent_at + INTERVAL 24 HOUR
  GROUP BY s.channel
), sent AS (
  SELECT channel, COUNT(*) AS sent, COUNT(*) FILTER (WHERE is_delivered) AS delivered FROM st GROUP BY channel
), cc AS (
  SELECT s.channel, s.sent, s.delivered, COALESCE(c.converted, 0) AS converted,
         ROUND(CAST(COALESCE(c.converted, 0) AS DOUBLE) * 100 / s.sent, 2) AS rate_pct
  FROM sent s LEFT JOIN conv c ON c.channel IS NOT DISTINCT FROM s.channel
), priced AS (
  SELECT cc.*, COALESCE(CAST(p.unit_price AS DOUBLE) * CASE p.basis WHEN 'sent' THEN cc.sent WHEN 'delivered' THEN cc.delivered END, 0) AS cost
  FROM cc LEFT JOIN prices p ON upper(trim(p.channel)) = upper(trim(cc.channel))
)
SELECT CAST(COALESCE(SUM(sent), 0) AS BIGINT) AS sent, CAST(COALESCE(SUM(converted), 0) AS BIGINT) AS converted,
       COALESCE(SUM(cost), 0) AS cost,
       COALESCE(SUM(cost) / NULLIF(SUM(converted), 0), 0) AS cac,
       COALESCE(CAST(SUM(converted) AS DOUBLE) * 100 / NULLIF(SUM(sent), 0), 0) AS rate_pct
FROM priced
