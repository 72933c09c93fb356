-- Per source table: row count and latest time.
WITH profile AS (
  SELECT 'members' AS table_name, COUNT(*) AS row_count, MAX(updated_at) AS latest, CAST(NULL AS VARCHAR) AS error FROM members
  UNION ALL SELECT 'companies', COUNT(*), MAX(updated_at), NULL FROM companies
  UNION ALL SELECT 'accounts', COUNT(*), MAX(updated_at), NULL FROM accounts
  UNION ALL SELECT 'credit_limits', COUNT(*), MAX(updated_at), NULL FROM credit_limits
  UNION ALL SELECT 'advances', COUNT(*), MAX(created_at), NULL FROM advances
  UNION ALL SELECT 'touches', COUNT(*), MAX(sent_at), NULL FROM touches
)
SELECT * FROM profile
