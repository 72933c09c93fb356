-- Accounts opened in each period, by the segment of the holder's latest employment.
WITH seg AS (
  SELECT c.company_id,
         CASE WHEN c.account_id IS NULL OR c.account_id = 1 OR a.account_id IS NULL THEN 'pension'
              WHEN c.account_id BETWEEN 2 AND 8 THEN 'group'
              ELSE COALESCE(c.sector, 'private') END AS segment
  FROM companies c LEFT JOIN (SELECT DISTINCT account_id FROM accounts) a ON a.account_id = c.account_id
), latest AS (
  SELECT document, company_id FROM (
    SELECT document, company_id, ROW_NUMBER() OVER (PARTITION BY document ORDER BY member_id DESC) AS rn
    FROM members) WHERE rn = 1
), opened AS (
  SELECT u.user_id, u.document,
         CASE WHEN CAST(u.opened_at AS DATE) BETWEEN DATE '2026-06-01' AND DATE '2026-06-20' THEN 'cur'
              WHEN CAST(u.opened_at AS DATE) BETWEEN DATE '2026-05-01' AND DATE '2026-05-20' THEN 'prev' END AS period
  FROM app_users u
)
SELECT COALESCE(s.segment, 'pension') AS segment, o.period, COUNT(*) AS accounts
FROM opened o JOIN latest l ON l.document = o.document LEFT JOIN seg s ON s.company_id = l.company_id
WHERE o.period IS NOT NULL
GROUP BY 1, 2
