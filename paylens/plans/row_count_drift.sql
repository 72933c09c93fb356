-- Static tables: today's row count against the last logged one.
WITH prev AS (
  SELECT table_name, row_count AS previous FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY table_name ORDER BY checked_at DESC) AS rn FROM row_count_log
    WHERE checked_at < TIMESTAMP '2026-07-01 08:00:00') WHERE rn = 1
), cur AS (
  SELECT 'app_users' AS table_name, COUNT(*) AS row_count FROM app_users
  UNION ALL SELECT 'prices', COUNT(*) FROM prices
  UNION ALL SELECT 'companies', COUNT(*) FROM companies
  UNION ALL SELECT 'accounts', COUNT(*) FROM accounts
)
SELECT c.table_name, c.row_count, p.previous,
       CASE WHEN p.previous IS NULL OR c.row_count >= p.previous THEN 'ok' ELSE 'error' END AS status
FROM cur c LEFT JOIN prev p ON p.table_name = c.table_name
