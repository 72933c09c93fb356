-- Each active employee's document with the first eligibility step not taken, and the latest advance and message.
WITH base AS (
  SELECT m.document, m.member_id FROM members m
  WHERE m.resigned_on IS NULL AND m.company_id IN (SELECT company_id FROM companies)
), account AS (
  SELECT document, user_id FROM (
    SELECT document, user_id, ROW_NUMBER() OVER (PARTITION BY document ORDER BY opened_at DESC NULLS LAST, user_id DESC) AS r
    FROM app_users WHERE document IS NOT NULL) WHERE r = 1
), people AS (
  SELECT d.document, a.user_id,
         EXISTS (SELECT 1 FROM base b JOIN credit_limits c ON c.member_id = b.member_id
                 WHERE b.document = d.document AND c.is_enabled AND c.resigned_on IS NULL) AS has_limit
  FROM (SELECT DISTINCT document FROM base) d LEFT JOIN account a ON a.document = d.document
), adv AS (
  SELECT user_id, MAX(created_at) AS last_advance, BOOL_OR(created_at >= TIMESTAMP '2026-06-01') AS this_month
  FROM advances WHERE status = 'FINISH' AND created_at < TIMESTAMP '2026-06-29' GROUP BY 1
), msg AS (
  SELECT trim(user_id) AS recipient, MAX(sent_at) AS last_message FROM touches WHERE sent_at < TIMESTAMP '2026-06-29' GROUP BY 1
), active AS (SELECT DISTINCT user_id FROM activity_daily WHERE metric_date = DATE '2026-06-21' AND is_mau_any)
SELECT p.document, p.user_id,
       CASE WHEN p.user_id IS NULL THEN 'no_account' WHEN NOT p.has_limit THEN 'no_limit'
            WHEN p.user_id NOT IN (SELECT user_id FROM active WHERE user_id IS NOT NULL) THEN 'inactive'
            WHEN COALESCE(adv.this_month, FALSE) THEN 'transacting' ELSE 'not_transacting' END AS stage,
       adv.last_advance, msg.last_message
FROM people p LEFT JOIN adv ON adv.user_id = p.user_id LEFT JOIN msg ON msg.recipient = CAST(p.user_id AS VARCHAR)
