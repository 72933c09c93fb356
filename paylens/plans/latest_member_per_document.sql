-- Per document: its highest-id employment and its latest-opened account.
WITH m AS (
  SELECT document, member_id, company_id, resigned_on FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY document ORDER BY member_id DESC) AS rn FROM members) WHERE rn = 1
), u AS (
  SELECT document, user_id FROM (
    SELECT document, user_id, ROW_NUMBER() OVER (PARTITION BY document ORDER BY opened_at DESC NULLS LAST, user_id DESC) AS rn
    FROM app_users WHERE document IS NOT NULL) WHERE rn = 1
)
SELECT m.document, m.member_id, m.company_id, m.resigned_on, u.user_id FROM m LEFT JOIN u ON u.document = m.document
