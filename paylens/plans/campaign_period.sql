-- Period of the top journey with the caller's start 2025-01-01 and no end, and its message count.
WITH j AS (SELECT journey_name FROM touches GROUP BY journey_name ORDER BY COUNT(*) DESC, journey_name LIMIT 1), sel AS (SELECT DISTINCT * FROM touches WHERE journey_name = (SELECT journey_name FROM j)),
b AS (SELECT DATE '2025-01-01' AS period_start, CAST(MAX(sent_at) AS DATE) AS period_end FROM sel)
SELECT (SELECT journey_name FROM j) AS journey_name, b.period_start, b.period_end,
       (SELECT COUNT(*) FROM sel WHERE CAST(sent_at AS DATE) BETWEEN b.period_start AND b.period_end) AS rows
FROM b
