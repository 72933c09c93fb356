-- Rows per table for each of the seven days before 2026-06-30, flagging missing days.
WITH days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2026-06-23', DATE '2026-06-29', INTERVAL 1 DAY) g(d)
), names AS (SELECT * FROM (VALUES ('advances'), ('touches'), ('members'), ('credit_limits')) v(table_name)
), counts AS (
  SELECT 'advances' AS table_name, CAST(created_at AS DATE) AS day, COUNT(*) AS n FROM advances WHERE status = 'FINISH' GROUP BY 2
  UNION ALL SELECT 'touches', CAST(sent_at AS DATE), COUNT(*) FROM touches GROUP BY 2
  UNION ALL SELECT 'members', CAST(updated_at AS DATE), COUNT(*) FROM members GROUP BY 2
  UNION ALL SELECT 'credit_limits', CAST(updated_at AS DATE), COUNT(*) FROM credit_limits GROUP BY 2
), r AS (
  SELECT n.table_name, d.day, COALESCE(c.n, 0) AS rows FROM names n CROSS JOIN days d
  LEFT JOIN counts c ON c.table_name = n.table_name AND c.day = d.day
)
SELECT table_name, day, rows, rows = 0 AS missing, BOOL_OR(rows = 0) OVER (PARTITION BY table_name) AS table_has_gap FROM r
