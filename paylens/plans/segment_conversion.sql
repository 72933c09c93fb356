-- Per segment of active employees: users reached and converting within 24 hours, volume and ticket.
WITH st AS (
  SELECT DISTINCT touch_id, CASE WHEN regexp_full_match(trim(user_id), '[0-9]+') THEN TRY_CAST(trim(user_id) AS BIGINT) END AS uid, channel, sent_at, is_delivered
  FROM touches WHERE split_part(journey_name, '-', 8) = 'advance' AND lower(journey_name) NOT LIKE '%tutorial%'
    AND sent_at >= TIMESTAMP '2026-06-01' AND sent_at < TIMESTAMP '2026-06-20'
), paid AS (
  SELECT DISTINCT txn_id, user_id, created_at, amount FROM advances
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
), pairs AS (
  SELECT s.uid, p.txn_id, p.amount
  FROM st s JOIN paid p ON p.user_id = s.uid AND p.created_at > s.sent_at AND p.created_at <= s.sent_at + INTERVAL 24 HOUR
), reached AS (
  SELECT us.segment, COUNT(DISTINCT us.user_id) AS reached FROM us JOIN st ON st.uid = us.user_id GROUP BY 1
), converted AS (
  SELECT us.segment, COUNT(DISTINCT us.user_id) AS converted FROM us JOIN pairs ON pairs.uid = us.user_id GROUP BY 1
), vol AS (
  SELECT segment, SUM(amount) AS volume, COUNT(*) AS n
  FROM (SELECT DISTINCT us.segment, pairs.txn_id, pairs.amount FROM us JOIN pairs ON pairs.uid = us.user_id) GROUP BY 1
)
SELECT r.segment, r.reached, COALESCE(c.converted, 0) AS converted,
       ROUND(CAST(COALESCE(c.converted, 0) AS DOUBLE) * 100 / r.reached, 2) AS rate_pct,
       CAST(COALESCE(v.volume, 0) AS DECIMAL(28,2)) AS volume,
       COALESCE(ROUND(CAST(v.volume AS DOUBLE) / v.n, 0), 0) AS ticket
FROM reached r LEFT JOIN converted c ON c.segment = r.segment LEFT JOIN vol v ON v.segment = r.segment
