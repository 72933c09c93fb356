-- Openings KPIs for the public segment, against the two latest months of the whole cube.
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
), cube AS (
  SELECT strftime(opened_at, '%Y-%m') AS month, CAST(day(opened_at) AS INTEGER) AS day, segment, employer, region,
         COUNT(*) AS openings
  FROM mo WHERE opened_at >= TIMESTAMP '2026-02-01' AND opened_at < TIMESTAMP '2026-07-01' AND employer IS NOT NULL
  GROUP BY 1, 2, 3, 4, 5
), mm AS (SELECT month, ROW_NUMBER() OVER (ORDER BY month DESC) AS r FROM (SELECT DISTINCT month FROM cube)),
f AS (SELECT * FROM cube WHERE segment = 'public'),
k AS (SELECT CAST(COALESCE(SUM(openings), 0) AS BIGINT) AS total,
             CAST(COALESCE(SUM(openings) FILTER (WHERE segment = 'public'), 0) AS BIGINT) AS public,
             CAST(COALESCE(SUM(openings) FILTER (WHERE segment = 'private'), 0) AS BIGINT) AS private,
             CAST(COALESCE(SUM(openings) FILTER (WHERE segment = 'group'), 0) AS BIGINT) AS "group",
             CAST(COALESCE(SUM(openings) FILTER (WHERE segment = 'pension'), 0) AS BIGINT) AS pension,
             CAST(COALESCE(SUM(openings) FILTER (WHERE month = (SELECT month FROM mm WHERE r = 1)), 0) AS BIGINT) AS latest,
             CAST(COALESCE(SUM(openings) FILTER (WHERE month = (SELECT month FROM mm WHERE r = 2)), 0) AS BIGINT) AS previous
      FROM f)
SELECT *, CASE WHEN previous <> 0 THEN (CAST(latest AS DOUBLE) - previous) / previous * 100 END AS change_pct FROM k
