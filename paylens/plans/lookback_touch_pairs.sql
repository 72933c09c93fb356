-- Every paid advance and scope message of the same user in the seven days up to it, newest first.
WITH st AS (
  SELECT DISTINCT touch_id, CASE WHEN regexp_full_match(trim(user_id), '[0-9]+') THEN TRY_CAST(trim(user_id) AS BIGINT) END AS uid, channel, sent_at
  FROM touches WHERE split_part(journey_name, '-', 8) = 'advance' AND lower(journey_name) NOT LIKE '%tutorial%'
), paid AS (
  SELECT DISTINCT txn_id, user_id, created_at FROM advances WHERE status = 'FINISH'
)
SELECT p.txn_id, s.touch_id, p.user_id, p.created_at, s.sent_at, s.channel,
       CAST(ROW_NUMBER() OVER (PARTITION BY p.txn_id ORDER BY s.sent_at DESC, s.channel ASC NULLS LAST, s.touch_id) AS INTEGER) AS rank
FROM paid p JOIN st s ON s.uid = p.user_id AND s.sent_at <= p.created_at AND s.sent_at > p.created_at - INTERVAL 7 DAY
