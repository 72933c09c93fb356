-- Per channel and number of messages in the week before: what became of the messages.
WITH st AS (
  SELECT DISTINCT touch_id, TRY_CAST(trim(user_id) AS BIGINT) AS uid, channel, sent_at, is_delivered, is_opened, is_clicked FROM touches
  WHERE split_part(journey_name, '-', 8) = 'advance' AND lower(journey_name) NOT LIKE '%tutorial%' AND regexp_full_match(trim(user_id), '[0-9]+')
), counted AS (
  SELECT *, COUNT(*) OVER (PARTITION BY uid ORDER BY sent_at RANGE BETWEEN INTERVAL '604799.999999 seconds' PRECEDING AND INTERVAL '1 microsecond' PRECEDING) AS before
  FROM st WHERE uid IS NOT NULL
), flagged AS (
  SELECT c.*, EXISTS (SELECT 1 FROM advances a WHERE a.status = 'FINISH' AND a.user_id = c.uid AND a.created_at > c.sent_at
                                               AND a.created_at <= c.sent_at + INTERVAL 24 HOUR) AS conv,
         CASE WHEN before = 0 THEN '0' WHEN before = 1 THEN '1' WHEN before <= 3 THEN '2-3' WHEN before <= 6 THEN '4-6'
              WHEN before <= 12 THEN '7-12' ELSE '13+' END AS band
  FROM counted c
)
SELECT channel, band, COUNT(*) AS messages, COUNT(DISTINCT uid) AS users, COUNT(*) FILTER (WHERE is_delivered) AS delivered,
       COUNT(*) FILTER (WHERE is_opened) AS opened, COUNT(*) FILTER (WHERE is_clicked) AS clicked, COUNT(*) FILTER (WHERE conv) AS converted,
       ROUND(CAST(COUNT(*) FILTER (WHERE conv) AS DOUBLE) * 100 / COUNT(*), 2) AS rate_pct
FROM flagged GROUP BY 1, 2
