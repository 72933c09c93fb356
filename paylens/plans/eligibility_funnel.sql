-- Distinct users among active employees with a known company, by limit and activity, plus users transacting this month.
WITH lim AS (SELECT DISTINCT member_id FROM credit_limits WHERE is_enabled AND resigned_on IS NULL), snap AS (
  SELECT user_id, BOOL_OR(COALESCE(is_mau_app, false)) AS mau_app, BOOL_OR(COALESCE(is_mau_any, false)) AS mau_any
  FROM activity_daily WHERE metric_date = DATE '2026-06-21' GROUP BY user_id
), base AS (
  SELECT m.user_id, (l.member_id IS NOT NULL) AS has_limit
  FROM members m LEFT JOIN lim l ON l.member_id = m.member_id
  WHERE m.resigned_on IS NULL AND m.user_id IS NOT NULL AND m.company_id IN (SELECT company_id FROM companies)
), pu AS (
  SELECT user_id, BOOL_OR(has_limit) AS lim, BOOL_OR(NOT has_limit) AS nolim FROM base GROUP BY user_id
), j AS (
  SELECT pu.*, COALESCE(s.mau_app, false) AS mau_app, COALESCE(s.mau_any, false) AS mau_any
  FROM pu LEFT JOIN snap s ON s.user_id = pu.user_id
)
SELECT COUNT(*) AS all_users,
       COUNT(*) FILTER (WHERE lim) AS with_limit,
       COUNT(*) FILTER (WHERE nolim) AS without_limit,
       COUNT(*) FILTER (WHERE mau_app) AS mau_app,
       COUNT(*) FILTER (WHERE mau_any) AS mau_any,
       COUNT(*) FILTER (WHERE mau_app AND lim) AS mau_app_with_limit,
       COUNT(*) FILTER (WHERE mau_any AND lim) AS mau_any_with_limit,
       (SELECT COUNT(DISTINCT user_id) FROM advances
        WHERE status = 'FINISH' AND created_at >= TIMESTAMP '2026-06-01' AND created_at < TIMESTAMP '2026-06-29') AS transacting
FROM j
