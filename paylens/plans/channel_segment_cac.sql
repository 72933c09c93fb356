-- Per channel and employee segment this month: messages, users converting within 24 hours, cost and cost per converted user.
WITH st AS (
  SELECT DISTINCT touch_id, CASE WHEN regexp_full_match(trim(user_id), '[0-9]+') THEN TRY_CAST(trim(user_id) AS BIGINT) END AS uid, channel, sent_at, is_delivered
  FROM touches WHERE split_part(journey_name, '-', 8) = 'advance' AND lower(journey_name) NOT LIKE '%tutorial%'
    AND sent_at >= TIMESTAMP '2026-06-01' AND sent_at < TIMESTAMP '2026-06-20'
), paid AS (
  SELECT DISTINCT txn_id, user_id, created_at FROM advances
  WHERE status = 'FINISH' AND created_at >= TIMESTAMP '2026-06-01' AND created_at < TIMESTAMP '2026-06-20'
), seg AS (
  SELECT c.company_id,
         CASE WHEN c.account_id IS NULL OR c.account_id = 1 THEN NULL
              WHEN c.account_id BETWEEN 2 AND 8 THEN 'group'
              ELSE COALESCE(c.sector, 'private') END AS segment
  FROM companies c
), us AS (
  SELECT DISTINCT m.user_id, s.segment FROM members m JOIN seg s ON s.company_id = m.company_id
  WHERE m.resigned_on IS NULL AND m.user_id IS NOT NULL AND s.segment IS NOT NULL
), flagged AS (
  SELECT s.*, EXISTS (SELECT 1 FROM paid p WHERE p.user_id = s.uid AND p.created_at > s.sent_at
                                             AND p.created_at <= s.sent_at + INTERVAL 24 HOUR) AS conv
  FROM st s
), rows AS (
  SELECT f.*, COALESCE(us.segment, 'unsegmented') AS segment FROM flagged f LEFT JOIN us ON us.user_id = f.uid
), cc AS (
  SELECT channel, segment, COUNT(*) AS sent, COUNT(*) FILTER (WHERE is_delivered) AS delivered,
         COUNT(DISTINCT uid) FILTER (WHERE conv) AS converted
  FROM rows GROUP BY channel, segment
), priced AS (
  SELECT cc.*, ROUND(CAST(converted AS DOUBLE) * 100 / sent, 2) AS rate_pct,
         COALESCE(CAST(p.unit_price AS DOUBLE) * CASE p.basis WHEN 'sent' THEN cc.sent WHEN 'delivered' THEN cc.delivered END, 0) AS cost
  FROM cc LEFT JOIN prices p ON upper(trim(p.channel)) = upper(trim(cc.channel))
)
SELECT channel, segment, sent, delivered, converted, rate_pct, cost, COALESCE(cost / NULLIF(converted, 0), 0) AS cac FROM priced
