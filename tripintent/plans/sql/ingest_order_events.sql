-- Per day: raw trade rows, quarantined rows, accepted distinct rows, replays and accepted order amount.
WITH r AS (SELECT * FROM order_events),
bad AS (SELECT * FROM r WHERE order_id IS NULL OR order_amt < 0 OR pay_amt < 0 OR consume_amt < 0),
acc AS (
  SELECT DISTINCT * FROM r
  WHERE order_id IS NOT NULL AND coalesce(order_amt < 0 OR pay_amt < 0 OR consume_amt < 0, false) = false
),
d AS (SELECT day, count(*) AS rows_in FROM r GROUP BY day),
q AS (SELECT day, count(*) AS n FROM bad GROUP BY day),
a AS (SELECT day, count(*) AS n, sum(order_amt) AS amount FROM acc GROUP BY day)
SELECT d.day, d.rows_in, coalesce(q.n, 0) AS quarantined, coalesce(a.n, 0) AS accepted,
       d.rows_in - coalesce(q.n, 0) - coalesce(a.n, 0) AS replays, coalesce(a.amount, 0) AS amount
FROM d LEFT JOIN q USING (day) LEFT JOIN a USING (day)
