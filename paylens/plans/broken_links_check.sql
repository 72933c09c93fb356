-- Per referring column: rows, rows without a value, and rows whose value the other table lacks.
WITH used AS (
  SELECT 'touches.user_id' AS link, NULLIF(trim(user_id), '') AS value,
         CASE WHEN regexp_full_match(trim(user_id), '[0-9]+') THEN TRY_CAST(trim(user_id) AS BIGINT) END IN (SELECT user_id FROM app_users WHERE user_id IS NOT NULL) AS found FROM touches
  UNION ALL SELECT 'advances.user_id', CAST(user_id AS VARCHAR), user_id IN (SELECT user_id FROM app_users WHERE user_id IS NOT NULL) FROM advances
  UNION ALL SELECT 'members.user_id', CAST(user_id AS VARCHAR), user_id IN (SELECT user_id FROM app_users WHERE user_id IS NOT NULL) FROM members
  UNION ALL SELECT 'activity_daily.user_id', CAST(user_id AS VARCHAR), user_id IN (SELECT user_id FROM app_users WHERE user_id IS NOT NULL) FROM activity_daily
  UNION ALL SELECT 'advances.company_id', CAST(company_id AS VARCHAR), company_id IN (SELECT company_id FROM companies WHERE company_id IS NOT NULL) FROM advances
  UNION ALL SELECT 'members.company_id', CAST(company_id AS VARCHAR), company_id IN (SELECT company_id FROM companies WHERE company_id IS NOT NULL) FROM members
  UNION ALL SELECT 'companies.account_id', CAST(account_id AS VARCHAR), account_id IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL) FROM companies
  UNION ALL SELECT 'deductions.account_id', CAST(account_id AS VARCHAR), account_id IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL) FROM deductions
  UNION ALL SELECT 'credit_limits.member_id', CAST(member_id AS VARCHAR), member_id IN (SELECT member_id FROM members WHERE member_id IS NOT NULL) FROM credit_limits
  UNION ALL SELECT 'deductions.document', document, document IN (SELECT document FROM app_users WHERE document IS NOT NULL) FROM deductions
), links(link) AS (
  VALUES ('touches.user_id'), ('advances.user_id'), ('members.user_id'), ('activity_daily.user_id'), ('advances.company_id'),
         ('members.company_id'), ('companies.account_id'), ('deductions.account_id'), ('credit_limits.member_id'), ('deductions.document')
), marked AS (
  SELECT *, value IS NOT NULL AND found IS NOT TRUE AS broken, TRUE AS present FROM used
), counts AS (
  SELECT l.link, COUNT(m.present) AS total, COUNT(*) FILTER (m.present AND m.value IS NULL) AS missing,
         COUNT(*) FILTER (m.broken) AS broken, COUNT(DISTINCT m.value) FILTER (m.broken) AS broken_values
  FROM links l LEFT JOIN marked m ON m.link = l.link GROUP BY l.link
)
SELECT link, total, missing, broken, broken_values, CASE WHEN total = 0 THEN 0.0 ELSE round(CAST(broken * 100 AS DOUBLE) / total, 2) END AS broken_pct
FROM counts
