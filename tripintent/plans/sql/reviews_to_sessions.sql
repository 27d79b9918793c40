-- Genuine reviews tied to the booking sessions of their placed hotel orders.
WITH orders AS (
  SELECT DISTINCT order_id, day AS order_day, checkin_day FROM stays
  WHERE type = 1 AND biz_type <> 'bill' AND performance_type = 1 AND is_excluded = 0 AND is_ordered = 1
),
sess AS (
  SELECT DISTINCT order_id, session_id FROM order_events
  WHERE is_order = 1 AND event_id IS NOT NULL AND event_id NOT IN ('', 'NULL') AND session_id IS NOT NULL
),
rts AS (
  SELECT DISTINCT r.review_id, r.order_id, s.session_id, o.order_day, o.checkin_day, r.body, r.tags
  FROM reviews r JOIN orders o USING (order_id) JOIN sess s USING (order_id)
  WHERE r.is_real = 1 AND r.is_risky = 0
),
tg AS (SELECT *, CASE WHEN position('"name":"TravelType","values":["' IN tags) > 0 THEN split_part(substr(tags, position('"name":"TravelType","values":["' IN tags) + 31), '"', 1) END AS scene FROM rts)
SELECT review_id, order_id, session_id, order_day, checkin_day, body, tags FROM rts
