-- Daily monitor: freshness of timestamped tables and drift of static ones.
WITH prev AS (
  SELECT table_name, row_count AS previous FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY table_name ORDER BY checked_at DESC) AS rn FROM row_count_log
    WHERE checked_at < TIMESTAMP '2026-07-01 08:00:00') WHERE rn = 1
), timed AS (
  SELECT 'members' AS table_name, COUNT(*) AS row_count, MAX(updated_at) AS latest FROM members
  UNION ALL SELECT 'companies', COUNT(*), MAX(updated_at) FROM companies
  UNION ALL SELECT 'accounts', COUNT(*), MAX(updated_at) FROM accounts
  UNION ALL SELECT 'credit_limits', COUNT(*), MAX(updated_at) FROM credit_limits
), aged AS (
  SELECT *, epoch_us(TIMESTAMP '2026-07-01 08:00:00') - epoch_us(latest) AS age_us FROM timed
), static AS (
  SELECT 'app_users' AS table_name, COUNT(*) AS row_count FROM app_users
  UNION ALL SELECT 'prices', COUNT(*) FROM prices
)
SELECT table_name, row_count, latest, CAST(floor(age_us / 86400000000.0) AS BIGINT) AS age_days,
       CASE WHEN latest IS NULL THEN 'error' WHEN age_us <= 26 * 3600000000 THEN 'ok'
            WHEN age_us <= 72 * 3600000000 THEN 'warn' ELSE 'error' END AS status
FROM aged
UNION ALL
SELECT s.table_name, s.row_count, NULL, NULL,
       CASE WHEN p.previous IS NULL OR s.row_count >= p.previous THEN 'ok' ELSE 'error' END
FROM static s LEFT JOIN prev p ON p.table_name = s.table_name
