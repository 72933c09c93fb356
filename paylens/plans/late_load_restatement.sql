-- Per segment and period as of 2026-06-20: month-to-date figures from rows loaded before 2026-06-21 00:00 against those from all rows.
WITH paid AS (
  SELECT DISTINCT txn_id, user_id, company_id, created_at, amount, loaded_at,
         CASE WHEN created_at >= TIMESTAMP '2026-06-01' AND created_at < TIMESTAMP '2026-06-21' THEN 'cur' ELSE 'prev' END AS period
  FROM advances WHERE status = 'FINISH' AND (
    (created_at >= TIMESTAMP '2026-06-01' AND created_at < TIMESTAMP '2026-06-21')
    OR (created_at >= TIMESTAMP '2026-05-01' AND created_at < TIMESTAMP '2026-05-21'))
), seg AS (
  SELECT p.*, COALESCE(CASE WHEN c.account_id IS NULL OR c.account_id = 1 OR a.account_id IS NULL THEN 'pension'
                            WHEN c.account_id BETWEEN 2 AND 8 THEN 'group'
                            ELSE COALESCE(c.sector, 'private') END, 'pension') AS segment,
         COALESCE(p.loaded_at < TIMESTAMP '2026-06-21', false) AS landed
  FROM paid p LEFT JOIN companies c ON c.company_id = p.company_id
  LEFT JOIN (SELECT DISTINCT account_id FROM accounts) a ON a.account_id = c.account_id
), agg AS (
  SELECT segment, period,
         COUNT(DISTINCT user_id) FILTER (WHERE landed) AS users_landed,
         COUNT(DISTINCT user_id) AS users_all,
         COUNT(*) FILTER (WHERE landed) AS txns_landed,
         COUNT(*) AS txns_all,
         CAST(COALESCE(SUM(amount) FILTER (WHERE landed), 0) AS DECIMAL(28,2)) AS volume_landed,
         CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS volume_all
  FROM seg GROUP BY segment, period
)
SELECT *, CASE WHEN volume_landed <> 0 THEN (CAST(volume_all AS DOUBLE) - CAST(volume_landed AS DOUBLE)) / CAST(volume_landed AS DOUBLE) * 100 END AS volume_restated_pct
FROM agg
