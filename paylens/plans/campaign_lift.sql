-- Recipients' advances in the week after a campaign's first message, against people with as many recent advances and no message.
WITH st AS (
  SELECT DISTINCT touch_id, journey_name, TRY_CAST(trim(user_id) AS BIGINT) AS user_id, CAST(sent_at AS DATE) AS day
  FROM touches WHERE split_part(journey_name, '-', 8) = 'advance' AND lower(journey_name) NOT LIKE '%tutorial%' AND regexp_full_match(trim(user_id), '[0-9]+')
), recipients AS (
  SELECT journey_name, user_id, MIN(day) AS d FROM st WHERE user_id IS NOT NULL GROUP BY 1, 2
), days AS (SELECT DISTINCT d FROM recipients
), paid AS (
  SELECT DISTINCT txn_id, user_id, CAST(created_at AS DATE) AS day FROM advances WHERE status = 'FINISH'
), taken AS (
  SELECT p.user_id, d, COUNT(*) FILTER (p.day < d) AS recent, COUNT(*) FILTER (p.day > d) AS coming
  FROM paid p JOIN days ON p.day BETWEEN d - 90 AND d + 7 GROUP BY 1, 2
), messaged AS (
  SELECT DISTINCT st.user_id, d, TRUE AS messaged FROM st JOIN days ON st.day BETWEEN d AND d + 7
), people AS (
  SELECT u.user_id, days.d, COALESCE(coming, 0) > 0 AS success, messaged IS NULL AS quiet,
         CASE WHEN COALESCE(recent, 0) < 2 THEN COALESCE(recent, 0) WHEN recent < 4 THEN 2 ELSE 4 END AS level
  FROM (SELECT user_id, MIN(opened_at) AS opened_at FROM app_users GROUP BY 1) u
  JOIN days ON u.opened_at < days.d
  LEFT JOIN taken ON taken.user_id = u.user_id AND taken.d = days.d
  LEFT JOIN messaged ON messaged.user_id = u.user_id AND messaged.d = days.d
), compared AS (
  SELECT d, level, AVG(CAST(success AS INT)) AS share FROM people WHERE quiet GROUP BY 1, 2
), sums AS (
  SELECT r.journey_name, COUNT(*) AS recipients, COUNT(*) FILTER (p.success) AS converted, SUM(c.share) AS expected
  FROM recipients r JOIN people p ON p.user_id = r.user_id AND p.d = r.d JOIN compared c ON c.d = p.d AND c.level = p.level GROUP BY 1
)
SELECT *, (converted - expected) / recipients * 100 AS lift_pct FROM sums
