-- Message stages and recipients converting within 30 calendar days, for the activity with most messages.
WITH a AS (SELECT activity_name FROM touches GROUP BY 1 ORDER BY COUNT(*) DESC, activity_name LIMIT 1
), sel AS (
  SELECT DISTINCT touch_id, trim(user_id) AS u, CASE WHEN regexp_full_match(trim(user_id), '[0-9]+') THEN TRY_CAST(trim(user_id) AS BIGINT) END AS uid, sent_at, is_delivered, is_opened, is_clicked
  FROM touches WHERE activity_name = (SELECT activity_name FROM a)
), paid AS (SELECT DISTINCT txn_id, user_id, created_at FROM advances WHERE status = 'FINISH')
SELECT (SELECT activity_name FROM a) AS activity_name,
       COUNT(DISTINCT u) AS sent,
       COUNT(DISTINCT u) FILTER (WHERE is_delivered) AS delivered,
       COUNT(DISTINCT u) FILTER (WHERE is_opened) AS opened,
       COUNT(DISTINCT u) FILTER (WHERE is_clicked) AS clicked,
       COUNT(DISTINCT u) FILTER (WHERE EXISTS (
         SELECT 1 FROM paid p WHERE p.user_id = sel.uid
           AND CAST(p.created_at AS DATE) - CAST(sel.sent_at AS DATE) BETWEEN 0 AND 30)) AS converted
FROM sel
