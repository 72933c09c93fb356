-- Current month to date with all groups against the whole previous month without groups 2 and 3.
WITH seg AS (
  SELECT c.company_id, c.account_id,
         CASE WHEN c.account_id IS NULL OR c.account_id = 1 OR a.account_id IS NULL THEN 'pension'
              WHEN c.account_id BETWEEN 2 AND 8 THEN 'group'
              ELSE COALESCE(c.sector, 'private') END AS segment
  FROM companies c LEFT JOIN (SELECT DISTINCT account_id FROM accounts) a ON a.account_id = c.account_id
), paid AS (SELECT DISTINCT * FROM advances WHERE status = 'FINISH'
), tagged AS (
  SELECT p.*, COALESCE(s.segment, 'pension') AS segment, s.account_id,
         CASE WHEN CAST(p.created_at AS DATE) BETWEEN DATE '2026-06-01' AND DATE '2026-06-20' THEN 'cur'
              WHEN CAST(p.created_at AS DATE) BETWEEN DATE '2026-05-01' AND DATE '2026-05-31' THEN 'prev' END AS period
  FROM paid p LEFT JOIN seg s ON s.company_id = p.company_id
), kept AS (
  SELECT * FROM tagged WHERE period = 'cur' OR (period = 'prev' AND (account_id IS NULL OR account_id NOT IN (2, 3)))
), m AS (
  SELECT segment,
         COUNT(DISTINCT user_id) FILTER (WHERE period = 'cur') AS users_cur,
         COUNT(*) FILTER (WHERE period = 'cur') AS txns_cur,
         CAST(COALESCE(SUM(amount) FILTER (WHERE period = 'cur'), 0) AS DECIMAL(28,2)) AS volume_cur,
         COUNT(DISTINCT user_id) FILTER (WHERE period = 'prev') AS users_prev,
         COUNT(*) FILTER (WHERE period = 'prev') AS txns_prev,
         CAST(COALESCE(SUM(amount) FILTER (WHERE period = 'prev'), 0) AS DECIMAL(28,2)) AS volume_prev
  FROM kept GROUP BY segment
)
SELECT *, CASE WHEN volume_prev <> 0 THEN (CAST(volume_cur AS DOUBLE) - CAST(volume_prev AS DOUBLE)) / CAST(volume_prev AS DOUBLE) * 100 END AS volume_change_pct
FROM m
