-- Users whose first paid advance ever falls in the month-to-date period.
WITH paid AS (
  SELECT DISTINCT * FROM advances WHERE status = 'FINISH'
), seg AS (
  SELECT c.company_id,
         CASE WHEN c.account_id IS NULL OR c.account_id = 1 OR a.account_id IS NULL THEN 'pension'
              WHEN c.account_id BETWEEN 2 AND 8 THEN 'group'
              ELSE COALESCE(c.sector, 'private') END AS segment
  FROM companies c LEFT JOIN (SELECT DISTINCT account_id FROM accounts) a ON a.account_id = c.account_id
), periods AS (
  SELECT 'cur' AS period, DATE '2026-06-01' AS first_day, DATE '2026-06-20' AS last_day
  UNION ALL SELECT 'prev', DATE '2026-05-01', DATE '2026-05-20'
), in_period AS (
  SELECT p.user_id, p.company_id, q.period, q.first_day
  FROM paid p JOIN periods q ON CAST(p.created_at AS DATE) BETWEEN q.first_day AND q.last_day
  WHERE p.user_id IS NOT NULL
)
SELECT COALESCE(s.segment, 'pension') AS segment, i.period, COUNT(DISTINCT i.user_id) AS new_users
FROM in_period i LEFT JOIN seg s ON s.company_id = i.company_id
WHERE NOT EXISTS (
  SELECT 1 FROM paid h WHERE h.user_id = i.user_id AND h.created_at < CAST(i.first_day AS TIMESTAMP)
)
GROUP BY 1, 2
