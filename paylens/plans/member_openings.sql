-- Per account of an employee: opening, segment, employer label and region of the document's latest employment.
WITH seg AS (
  SELECT c.company_id,
         CASE WHEN c.account_id IS NULL OR c.account_id = 1 OR a.account_id IS NULL THEN 'pension'
              WHEN c.account_id BETWEEN 2 AND 8 THEN 'group'
              ELSE COALESCE(c.sector, 'private') END AS segment,
         upper(c.company_name) AS employer,
         CASE WHEN c.state IN ('AC','AP','AM','PA','RO','RR','TO') THEN 'Norte'
              WHEN c.state IN ('AL','BA','CE','MA','PB','PE','PI','RN','SE') THEN 'Nordeste'
              WHEN c.state IN ('DF','GO','MT','MS') THEN 'Centro-Oeste'
              WHEN c.state IN ('ES','MG','RJ','SP') THEN 'Sudeste'
              WHEN c.state IN ('PR','RS','SC') THEN 'Sul'
              ELSE 'Outra/Não Identificada' END AS region
  FROM companies c LEFT JOIN (SELECT DISTINCT account_id FROM accounts) a ON a.account_id = c.account_id
), latest AS (
  SELECT document, member_id, company_id FROM (
    SELECT document, member_id, company_id, ROW_NUMBER() OVER (PARTITION BY document ORDER BY member_id DESC) AS rn
    FROM members) WHERE rn = 1
), mo AS (
  SELECT u.user_id, u.document, l.member_id, u.opened_at, COALESCE(s.segment, 'pension') AS segment, s.employer,
         COALESCE(s.region, 'Outra/Não Identificada') AS region
  FROM latest l JOIN app_users u ON u.document = l.document LEFT JOIN seg s ON s.company_id = l.company_id
)
SELECT user_id, document, member_id, opened_at, segment, employer, region FROM mo
