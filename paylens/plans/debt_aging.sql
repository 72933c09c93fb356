-- Paid advances repaid by payroll deductions, oldest first, per document and employer group.
WITH paid AS (SELECT DISTINCT * FROM advances WHERE status = 'FINISH' AND created_at < TIMESTAMP '2026-06-01' AND amount > 0
), a AS (
  SELECT p.txn_id, u.document, c.account_id, p.amount, CAST(date_trunc('month', p.created_at) + INTERVAL 1 MONTH AS DATE) AS due_month,
         SUM(p.amount) OVER (PARTITION BY u.document, c.account_id ORDER BY p.created_at, p.txn_id ROWS UNBOUNDED PRECEDING) AS owed
  FROM paid p JOIN app_users u ON u.user_id = p.user_id JOIN companies c ON c.company_id = p.company_id
  WHERE u.document IS NOT NULL AND c.account_id IS NOT NULL
), d AS (
  SELECT document, account_id, payroll_month, SUM(SUM(amount)) OVER (PARTITION BY document, account_id ORDER BY payroll_month) AS total
  FROM deductions WHERE payroll_month <= DATE '2026-06-01' AND amount > 0 GROUP BY 1, 2, 3
), r AS (
  SELECT a.txn_id, a.document, a.account_id, a.amount, a.due_month,
         CAST(GREATEST(LEAST(a.amount, COALESCE(MAX(d.total), 0) - a.owed + a.amount), 0) AS DECIMAL(28,2)) AS repaid,
         MIN(d.payroll_month) FILTER (d.total >= a.owed) AS covered_month
  FROM a LEFT JOIN d ON d.document = a.document AND d.account_id = a.account_id
  GROUP BY a.txn_id, a.document, a.account_id, a.amount, a.due_month, a.owed
)
SELECT txn_id, document, account_id, amount, due_month, repaid, CAST(amount - repaid AS DECIMAL(28,2)) AS open_amount,
       CASE WHEN repaid = amount THEN GREATEST(covered_month, due_month) END AS settled_month,
       CASE WHEN repaid < amount THEN CAST(date_diff('month', due_month, DATE '2026-06-01') AS INT) END AS months_overdue
FROM r
