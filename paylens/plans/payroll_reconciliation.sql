-- Advances of each month against next month's payroll deductions per document and group, with running balance.
WITH paid AS (SELECT DISTINCT * FROM advances WHERE status = 'FINISH'), side AS (
  SELECT u.document, c.account_id, CAST(date_trunc('month', p.created_at) + INTERVAL 1 MONTH AS DATE) AS payroll_month, p.amount
  FROM paid p JOIN app_users u ON u.user_id = p.user_id JOIN companies c ON c.company_id = p.company_id
  WHERE p.user_id IS NOT NULL AND u.document IS NOT NULL AND c.account_id IS NOT NULL
), a AS (SELECT document, account_id, payroll_month, SUM(amount) AS advanced FROM side GROUP BY 1, 2, 3
), d AS (SELECT document, account_id, payroll_month, SUM(amount) AS deducted FROM deductions GROUP BY 1, 2, 3
), j AS (
  SELECT COALESCE(a.document, d.document) AS document, COALESCE(a.account_id, d.account_id) AS account_id,
         COALESCE(a.payroll_month, d.payroll_month) AS payroll_month,
         CAST(COALESCE(a.advanced, 0) AS DECIMAL(28,2)) AS advanced, CAST(COALESCE(d.deducted, 0) AS DECIMAL(28,2)) AS deducted
  FROM a FULL JOIN d ON d.document = a.document AND d.account_id = a.account_id AND d.payroll_month = a.payroll_month
), b AS (
  SELECT *, CAST(SUM(advanced - deducted) OVER (PARTITION BY document, account_id ORDER BY payroll_month
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS balance
  FROM j
)
SELECT *, CASE WHEN balance > 0 THEN 'debt' WHEN balance < 0 THEN 'credit' ELSE 'settled' END AS state FROM b
