-- Per segment: latest two months of the cube cut at the latest day with data.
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
dd AS (SELECT MAX(day) AS d FROM cube WHERE month = (SELECT month FROM mm WHERE r = 1)),
tagged AS (SELECT c.*, CASE WHEN c.month = (SELECT month FROM mm WHERE r = 1) THEN 'cur'
                            WHEN c.month = (SELECT month FROM mm WHERE r = 2) THEN 'prev' END AS period
           FROM cube c WHERE c.day <= (SELECT d FROM dd)), s AS (SELECT * FROM (VALUES ('public'), ('private'), ('group'), ('pension')) v(segment)),
p AS (SELECT s.segment,
             CAST(COALESCE(SUM(t.openings) FILTER (WHERE t.period = 'cur'), 0) AS BIGINT) AS cur,
             CAST(COALESCE(SUM(t.openings) FILTER (WHERE t.period = 'prev'), 0) AS BIGINT) AS prev
      FROM s LEFT JOIN tagged t ON t.segment = s.segment GROUP BY s.segment)
SELECT segment, cur, prev, CASE WHEN prev <> 0 THEN (CAST(cur AS DOUBLE) - prev) / prev * 100 END AS change_pct,
       CASE WHEN cur > prev THEN 'up' WHEN cur < prev THEN 'down' ELSE 'flat' END AS direction FROM p
