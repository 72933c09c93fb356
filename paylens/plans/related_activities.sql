-- The top one-activity journey whose campaign id other activities carry, widened by those activities.
WITH names AS (SELECT journey_name, activity_name, COUNT(*) AS n FROM touches GROUP BY 1, 2
), single AS (
  SELECT journey_name, MIN(activity_name) AS activity, SUM(n) AS n,
         NULLIF(regexp_extract(journey_name, '[-_](\d{8,})[-_]', 1), '') AS cid
  FROM names GROUP BY 1 HAVING COUNT(*) = 1
), j AS (
  SELECT * FROM single s
  WHERE cid IS NOT NULL AND EXISTS (SELECT 1 FROM names m WHERE contains(m.activity_name, s.cid) AND m.activity_name <> s.activity)
  ORDER BY n DESC, journey_name LIMIT 1
), prim AS (
  SELECT t.activity_name, t.channel, COUNT(DISTINCT trim(user_id)) AS users,
         CAST(MIN(sent_at) AS DATE) AS first_day, CAST(MAX(sent_at) AS DATE) AS last_day, 0 AS priority
  FROM touches t JOIN j ON j.journey_name = t.journey_name GROUP BY 1, 2
), extra AS (
  SELECT t.activity_name, t.channel, COUNT(DISTINCT trim(user_id)) AS users,
         CAST(MIN(sent_at) AS DATE) AS first_day, CAST(MAX(sent_at) AS DATE) AS last_day, 1 AS priority
  FROM touches t JOIN j ON contains(t.activity_name, j.cid) AND t.activity_name <> j.activity GROUP BY 1, 2
  ORDER BY first_day, users DESC, activity_name, channel NULLS LAST LIMIT 50
), chosen AS (SELECT * FROM prim UNION ALL SELECT * FROM extra)
SELECT activity_name, channel, CAST(priority AS INTEGER) AS priority, users,
       MIN(first_day) OVER () AS period_start, MAX(last_day) OVER () AS period_end
FROM chosen
