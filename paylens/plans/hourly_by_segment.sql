-- Paid advances by segment of the advance's company and hour of day.
WITH paid AS (SELECT DISTINCT * FROM advances WHERE status = 'FINISH'), seg AS (
  SELECT c.company_id,
         CASE WHEN c.account_id IS NULL OR c.account_id = 1 OR a.account_id IS NULL THEN 'pension'
              WHEN c.account_id BETWEEN 2 AND 8 THEN 'group'
              ELSE COALESCE(c.sector, 'private') END AS segment
  FROM companies c LEFT JOIN (SELECT DISTINCT account_id FROM accounts) a ON a.account_id = c.account_id
)
SELECT COALESCE(s.segment, 'pension') AS segment, CAST(hour(p.created_at) AS INTEGER) AS hour, COUNT(*) AS txns
FROM paid p LEFT JOIN seg s ON s.company_id = p.company_id GROUP BY 1, 2
