-- Per month and number of channels before an advance: conversions and distinct users.
WITH st AS (
  SELECT DISTINCT touch_id, CASE WHEN regexp_full_match(trim(user_id), '[0-9]+') THEN TRY_CAST(trim(user_id) AS BIGINT) END AS uid, channel, sent_at
  FROM touches WHERE split_part(journey_name, '-', 8) = 'advance' AND lower(journey_name) NOT LIKE '%tutorial%'
), events AS (
  SELECT DISTINCT user_id, created_at FROM advances
  WHERE status = 'FINISH' AND user_id IS NOT NULL AND created_at >= TIMESTAMP '2026-01-01' AND created_at < TIMESTAMP '2026-06-20'
), pairs AS (
  SELECT e.user_id, e.created_at, s.channel, s.sent_at, s.touch_id
  FROM events e JOIN st s ON s.uid = e.user_id AND s.sent_at <= e.created_at AND s.sent_at > e.created_at - INTERVAL 7 DAY
), per_channel AS (
  SELECT user_id, created_at, channel, MAX(sent_at) AS latest FROM pairs WHERE channel IS NOT NULL GROUP BY 1, 2, 3
), last_touch AS (
  SELECT user_id, created_at, channel AS last_channel FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id, created_at ORDER BY sent_at DESC, channel ASC NULLS LAST, touch_id) AS rn
    FROM pairs) WHERE rn = 1
), paths AS (
  SELECT l.user_id, l.created_at, strftime(l.created_at, '%Y-%m') AS month,
         (SELECT COUNT(*) FROM per_channel p WHERE p.user_id = l.user_id AND p.created_at = l.created_at) AS n_channels,
         l.last_channel,
         COALESCE((SELECT string_agg(p.channel, '+' ORDER BY p.latest DESC, p.channel)
                   FROM per_channel p WHERE p.user_id = l.user_id AND p.created_at = l.created_at), '') AS path
  FROM last_touch l
)
SELECT month, n_channels, COUNT(*) AS conversions, COUNT(DISTINCT user_id) AS users FROM paths GROUP BY 1, 2
