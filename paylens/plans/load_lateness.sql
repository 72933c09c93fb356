-- Per table and event day: rows by whole days between the event and the time the row landed.
WITH l AS (
  SELECT 'advances' AS table_name, CAST(created_at AS DATE) AS day,
         floor(date_diff('microsecond', created_at, loaded_at) / 86400000000) AS late
  FROM advances WHERE created_at IS NOT NULL
  UNION ALL
  SELECT 'touches', CAST(sent_at AS DATE), floor(date_diff('microsecond', sent_at, loaded_at) / 86400000000)
  FROM touches WHERE sent_at IS NOT NULL
)
SELECT table_name, day, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE late < 1) AS same_day,
       COUNT(*) FILTER (WHERE late BETWEEN 1 AND 7) AS late_1_7d,
       COUNT(*) FILTER (WHERE late BETWEEN 8 AND 30) AS late_8_30d,
       COUNT(*) FILTER (WHERE late > 30) AS late_over_30d,
       CAST(MAX(late) AS BIGINT) AS max_days_late,
       ROUND(COUNT(*) FILTER (WHERE late >= 1) * 100.0 / COUNT(*), 2) AS late_pct
FROM l GROUP BY table_name, day
