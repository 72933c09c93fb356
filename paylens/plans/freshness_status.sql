-- Freshness of each table's latest row against 2026-07-01 08:00.
WITH profile AS (
  SELECT 'members' AS table_name, COUNT(*) AS row_count, MAX(updated_at) AS latest, CAST(NULL AS VARCHAR) AS error FROM members
  UNION ALL SELECT 'companies', COUNT(*), MAX(updated_at), NULL FROM companies
  UNION ALL SELECT 'accounts', COUNT(*), MAX(updated_at), NULL FROM accounts
  UNION ALL SELECT 'credit_limits', COUNT(*), MAX(updated_at), NULL FROM credit_limits
  UNION ALL SELECT 'advances', COUNT(*), MAX(created_at), NULL FROM advances
  UNION ALL SELECT 'touches', COUNT(*), MAX(sent_at), NULL FROM touches
), fresh AS (
  SELECT table_name, latest, row_count,
         epoch_us(TIMESTAMP '2026-07-01 08:00:00') - epoch_us(latest) AS age_us FROM profile
), status AS (
  SELECT table_name, latest, row_count,
         CAST(floor(age_us / 3600000000.0) AS BIGINT) AS age_hours,
         CAST(floor(age_us / 86400000000.0) AS BIGINT) AS age_days,
         CASE WHEN latest IS NULL THEN 'error' WHEN age_us <= 26 * 3600000000 THEN 'ok'
              WHEN age_us <= 72 * 3600000000 THEN 'warn' ELSE 'error' END AS status
  FROM fresh
)
SELECT table_name, latest, age_hours, age_days, status FROM status
