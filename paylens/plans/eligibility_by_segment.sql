-- Per segment: employees, account holders, limit split, activity by limit and users transacting this month.
WITH lim AS (SELECT DISTINCT member_id FROM credit_limits WHERE is_enabled AND resigned_on IS NULL), snap AS (
  SELECT user_id, BOOL_OR(COALESCE(is_mau_app, false)) AS mau_app, BOOL_OR(COALESCE(is_mau_any, false)) AS mau_any
  FROM activity_daily WHERE metric_date = DATE '2026-06-21' GROUP BY user_id
), seg AS (
  SELECT c.company_id,
         CASE WHEN c.account_id IS NULL OR c.account_id = 1 OR a.account_id IS NULL THEN 'pension'
              WHEN c.account_id BETWEEN 2 AND 8 THEN 'group'
              WHEN c.sector = 'public' THEN 'public' ELSE 'private' END AS segment
  FROM companies c LEFT JOIN (SELECT DISTINCT account_id FROM accounts) a ON a.account_id = c.account_id
), act AS (
  SELECT m.document, s.segment, (l.member_id IS NOT NULL) AS has_limit
  FROM members m JOIN seg s ON s.company_id = m.company_id LEFT JOIN lim l ON l.member_id = m.member_id
  WHERE m.resigned_on IS NULL
), latest AS (
  SELECT document, user_id FROM (
    SELECT document, user_id,
           ROW_NUMBER() OVER (PARTITION BY document ORDER BY opened_at DESC NULLS LAST, user_id DESC) AS rn
    FROM app_users WHERE document IS NOT NULL) WHERE rn = 1
), pd AS (
  SELECT segment, document, BOOL_OR(has_limit) AS lim FROM act GROUP BY segment, document
), j AS (
  SELECT pd.segment, pd.lim, l.user_id, COALESCE(s.mau_any, false) AS mau
  FROM pd LEFT JOIN latest l ON l.document = pd.document LEFT JOIN snap s ON s.user_id = l.user_id
), st AS (
  SELECT segment, COUNT(*) AS members, COUNT(user_id) AS users,
         COUNT(*) FILTER (WHERE user_id IS NOT NULL AND lim) AS with_limit,
         COUNT(*) FILTER (WHERE user_id IS NOT NULL AND NOT lim) AS without_limit,
         COUNT(*) FILTER (WHERE user_id IS NOT NULL AND lim AND mau) AS mau_with_limit,
         COUNT(*) FILTER (WHERE user_id IS NOT NULL AND NOT lim AND mau) AS mau_without_limit
  FROM j GROUP BY segment
), tx AS (
  SELECT COALESCE(s.segment, 'pension') AS segment, COUNT(DISTINCT a.user_id) AS transacting
  FROM (SELECT DISTINCT * FROM advances WHERE status = 'FINISH'
          AND created_at >= TIMESTAMP '2026-06-01' AND created_at < TIMESTAMP '2026-06-29') a
  LEFT JOIN seg s ON s.company_id = a.company_id
  WHERE a.user_id IS NOT NULL GROUP BY 1
)
SELECT COALESCE(st.segment, tx.segment) AS segment,
       COALESCE(st.members, 0) AS members, COALESCE(st.users, 0) AS users,
       COALESCE(st.members, 0) - COALESCE(st.users, 0) AS no_account,
       COALESCE(st.with_limit, 0) AS with_limit, COALESCE(st.without_limit, 0) AS without_limit,
       COALESCE(st.mau_with_limit, 0) AS mau_with_limit, COALESCE(st.mau_without_limit, 0) AS mau_without_limit,
       COALESCE(tx.transacting, 0) AS transacting
FROM st FULL JOIN tx ON tx.segment = st.segment
