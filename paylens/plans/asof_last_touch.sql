-- Per paid-advance event, the latest scope message of the user within the seven days before it.
WITH st AS (
  SELECT DISTINCT touch_id, CASE WHEN regexp_full_match(trim(user_id), '[0-9]+') THEN TRY_CAST(trim(user_id) AS BIGINT) END AS uid, channel, sent_at
  FROM touches WHERE split_part(journey_name, '-', 8) = 'advance' AND lower(journey_name) NOT LIKE '%tutorial%'
), events AS (
  SELECT DISTINCT user_id, created_at FROM advances WHERE status = 'FINISH' AND user_id IS NOT NULL
)
SELECT user_id, created_at, touch_id, sent_at, channel FROM (
  SELECT e.user_id, e.created_at, s.touch_id, s.sent_at, s.channel,
         ROW_NUMBER() OVER (PARTITION BY e.user_id, e.created_at ORDER BY s.sent_at DESC, s.channel ASC NULLS LAST, s.touch_id) AS rn
  FROM events e JOIN st s ON s.uid = e.user_id AND s.sent_at <= e.created_at AND s.sent_at > e.created_at - INTERVAL 7 DAY
) WHERE rn = 1
