-- Top 50 activities whose activity or journey name contains the campaign id of the top journey.
WITH j AS (SELECT journey_name FROM touches GROUP BY journey_name ORDER BY COUNT(*) DESC, journey_name LIMIT 1), id AS (
  SELECT NULLIF(regexp_extract(journey_name, '[-_](\d{8,})[-_]', 1), '') AS cid FROM j
), sel AS (
  SELECT DISTINCT t.* FROM touches t, id
  WHERE id.cid IS NOT NULL AND (contains(t.activity_name, id.cid) OR contains(t.journey_name, id.cid))
)
SELECT activity_name, channel, COUNT(DISTINCT trim(user_id)) AS users,
       CAST(MIN(sent_at) AS DATE) AS first_day, CAST(MAX(sent_at) AS DATE) AS last_day
FROM sel GROUP BY activity_name, channel
ORDER BY users DESC, activity_name, channel NULLS LAST LIMIT 50
