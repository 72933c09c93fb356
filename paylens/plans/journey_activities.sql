-- Activities of the journey with most messages: distinct recipients, first and last send day.
WITH j AS (SELECT journey_name FROM touches GROUP BY journey_name ORDER BY COUNT(*) DESC, journey_name LIMIT 1), sel AS (SELECT DISTINCT * FROM touches WHERE journey_name = (SELECT journey_name FROM j))
SELECT activity_name, channel, COUNT(DISTINCT trim(user_id)) AS users,
       CAST(MIN(sent_at) AS DATE) AS first_day, CAST(MAX(sent_at) AS DATE) AS last_day
FROM sel GROUP BY activity_name, channel
