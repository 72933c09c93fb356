-- Per paid-advance event, its last message from all rows and from those landed before June 2026.
WITH st AS (
  SELECT DISTINCT touch_id, TRY_CAST(trim(user_id) AS BIGINT) AS uid, channel, sent_at, loaded_at FROM touches
  WHERE split_part(journey_name, '-', 8) = 'advance' AND lower(journey_name) NOT LIKE '%tutorial%' AND regexp_full_match(trim(user_id), '[0-9]+')
), ev AS (
  SELECT user_id, created_at, MIN(loaded_at) < TIMESTAMP '2026-06-01' AS known
  FROM advances WHERE status = 'FINISH' AND user_id IS NOT NULL GROUP BY 1, 2
), pairs AS (
  SELECT e.user_id, e.created_at, s.touch_id, s.channel, s.sent_at, s.loaded_at < TIMESTAMP '2026-06-01' AS early
  FROM ev e JOIN st s ON s.uid = e.user_id AND s.sent_at <= e.created_at AND s.sent_at > e.created_at - INTERVAL 7 DAY
), now AS (
  SELECT * FROM pairs
  QUALIFY ROW_NUMBER() OVER (PARTITION BY user_id, created_at ORDER BY sent_at DESC, channel NULLS LAST, touch_id) = 1
), old AS (
  SELECT * FROM pairs WHERE early
  QUALIFY ROW_NUMBER() OVER (PARTITION BY user_id, created_at ORDER BY sent_at DESC, channel NULLS LAST, touch_id) = 1
)
SELECT e.user_id, e.created_at, n.touch_id, n.channel,
       CASE WHEN e.known THEN o.touch_id END AS old_touch_id, CASE WHEN e.known THEN o.channel END AS old_channel,
       CASE WHEN NOT e.known THEN 'new' WHEN n.touch_id IS NOT DISTINCT FROM o.touch_id THEN 'same' ELSE 'changed' END AS change
FROM ev e LEFT JOIN now n ON n.user_id = e.user_id AND n.created_at = e.created_at
          LEFT JOIN old o ON o.user_id = e.user_id AND o.created_at = e.created_at
