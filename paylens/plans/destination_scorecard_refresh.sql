-- The published PIX scorecard with opened accounts.
WITH seg AS (
  SELECT c.company_id, c.account_id,
         CASE WHEN c.account_id IS NULL OR c.account_id = 1 OR a.account_id IS NULL THEN 'pension'
              WHEN c.account_id BETWEEN 2 AND 8 THEN 'group'
              ELSE COALESCE(c.sector, 'private') END AS segment
  FROM companies c LEFT JOIN (SELECT DISTINCT account_id FROM accounts) a ON a.account_id = c.account_id
), paid AS (SELECT DISTINCT * FROM advances WHERE status = 'FINISH'
), firsts AS (SELECT user_id, MIN(created_at) AS first_at FROM paid WHERE user_id IS NOT NULL GROUP BY user_id
), periods AS (
  SELECT 'cur' AS period, DATE '2026-06-01' AS first_day, DATE '2026-06-20' AS last_day
  UNION ALL SELECT 'prev', DATE '2026-05-01', DATE '2026-05-20'
), tagged AS (
  SELECT p.*, q.period, q.first_day, COALESCE(s.segment, 'pension') AS segment, f.first_at
  FROM paid p JOIN periods q ON CAST(p.created_at AS DATE) BETWEEN q.first_day AND q.last_day
  LEFT JOIN seg s ON s.company_id = p.company_id LEFT JOIN firsts f ON f.user_id = p.user_id
), latest AS (
  SELECT document, company_id FROM (
    SELECT document, company_id, ROW_NUMBER() OVER (PARTITION BY document ORDER BY member_id DESC) AS rn FROM members)
  WHERE rn = 1
), opened AS (
  SELECT u.user_id, u.document, q.period, COALESCE(s.segment, 'pension') AS segment
  FROM app_users u JOIN periods q ON CAST(u.opened_at AS DATE) BETWEEN q.first_day AND q.last_day
  JOIN latest l ON l.document = u.document LEFT JOIN seg s ON s.company_id = l.company_id
), m AS (
  SELECT segment, period, COUNT(DISTINCT user_id) AS users, COUNT(*) AS txns, COALESCE(SUM(amount), 0) AS volume,
         COUNT(DISTINCT CASE WHEN created_at = first_at THEN user_id END) AS new_users, 0 AS openings
  FROM tagged WHERE destination = 'PIX' GROUP BY 1, 2
  UNION ALL
  SELECT segment, period, 0, 0, 0, 0, COUNT(*) FROM opened GROUP BY 1, 2
), w AS (
  SELECT segment,
         CAST(SUM(CASE WHEN period = 'cur' THEN users ELSE 0 END) AS BIGINT) AS users_cur,
         CAST(SUM(CASE WHEN period = 'cur' THEN txns ELSE 0 END) AS BIGINT) AS txns_cur,
         CAST(SUM(CASE WHEN period = 'cur' THEN volume ELSE 0 END) AS DECIMAL(28,2)) AS volume_cur,
         CAST(SUM(CASE WHEN period = 'cur' THEN new_users ELSE 0 END) AS BIGINT) AS new_users_cur,
         CAST(SUM(CASE WHEN period = 'cur' THEN openings ELSE 0 END) AS BIGINT) AS openings_cur,
         CAST(SUM(CASE WHEN period = 'prev' THEN users ELSE 0 END) AS BIGINT) AS users_prev,
         CAST(SUM(CASE WHEN period = 'prev' THEN txns ELSE 0 END) AS BIGINT) AS txns_prev,
         CAST(SUM(CASE WHEN period = 'prev' THEN volume ELSE 0 END) AS DECIMAL(28,2)) AS volume_prev,
         CAST(SUM(CASE WHEN period = 'prev' THEN new_users ELSE 0 END) AS BIGINT) AS new_users_prev,
         CAST(SUM(CASE WHEN period = 'prev' THEN openings ELSE 0 END) AS BIGINT) AS openings_prev
  FROM m WHERE segment IN ('public', 'private', 'group', 'pension') GROUP BY segment
), sc AS (
  SELECT * FROM w WHERE users_cur <> 0 OR txns_cur <> 0 OR volume_cur <> 0 OR new_users_cur <> 0 OR openings_cur <> 0
     OR users_prev <> 0 OR txns_prev <> 0 OR volume_prev <> 0 OR new_users_prev <> 0 OR openings_prev <> 0
), t AS (
  SELECT * FROM sc UNION ALL
  SELECT 'total', SUM(users_cur), SUM(txns_cur), SUM(volume_cur), SUM(new_users_cur), SUM(openings_cur),
         SUM(users_prev), SUM(txns_prev), SUM(volume_prev), SUM(new_users_prev), SUM(openings_prev) FROM sc
), l AS (
  SELECT segment, 'users' AS measure, CAST(users_cur AS DECIMAL(28,2)) AS cur, CAST(users_prev AS DECIMAL(28,2)) AS prev FROM t
  UNION ALL SELECT segment, 'txns', txns_cur, txns_prev FROM t
  UNION ALL SELECT segment, 'volume', volume_cur, volume_prev FROM t
  UNION ALL SELECT segment, 'new_users', new_users_cur, new_users_prev FROM t
  UNION ALL SELECT segment, 'accounts', openings_cur, openings_prev FROM t
  UNION ALL SELECT segment, 'ticket',
         CAST(COALESCE(ROUND(CAST(volume_cur AS DOUBLE) / NULLIF(txns_cur, 0), 2), 0) AS DECIMAL(28,2)),
         CAST(COALESCE(ROUND(CAST(volume_prev AS DOUBLE) / NULLIF(txns_prev, 0), 2), 0) AS DECIMAL(28,2)) FROM t
), d AS (
  SELECT *, CASE WHEN prev <> 0 THEN (CAST(cur AS DOUBLE) - CAST(prev AS DOUBLE)) / CAST(prev AS DOUBLE) * 100 END AS change_pct,
         CASE WHEN cur > prev THEN 'up' WHEN cur < prev THEN 'down' ELSE 'flat' END AS direction FROM l
)
SELECT segment, measure, cur, prev, change_pct FROM d
