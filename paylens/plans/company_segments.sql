-- Per employer: segment under both rules, region and upper-cased label.
WITH known AS (SELECT DISTINCT account_id FROM accounts)
SELECT c.company_id,
       CASE WHEN c.account_id IS NULL OR c.account_id = 1 OR k.account_id IS NULL THEN 'pension'
            WHEN c.account_id BETWEEN 2 AND 8 THEN 'group' ELSE COALESCE(c.sector, 'private') END AS segment_txn,
       CASE WHEN c.account_id IS NULL OR c.account_id = 1 OR k.account_id IS NULL THEN 'pension'
            WHEN c.account_id BETWEEN 2 AND 8 THEN 'group' WHEN c.sector = 'public' THEN 'public' ELSE 'private' END AS segment_member,
       CASE WHEN c.state IN ('AC','AP','AM','PA','RO','RR','TO') THEN 'Norte'
              WHEN c.state IN ('AL','BA','CE','MA','PB','PE','PI','RN','SE') THEN 'Nordeste'
              WHEN c.state IN ('DF','GO','MT','MS') THEN 'Centro-Oeste'
              WHEN c.state IN ('ES','MG','RJ','SP') THEN 'Sudeste'
              WHEN c.state IN ('PR','RS','SC') THEN 'Sul'
              ELSE 'Outra/Não Identificada' END AS region,
       upper(c.company_name) AS employer
FROM companies c LEFT JOIN known k ON k.account_id = c.account_id
