-- Sessions whose narrow weak labels disagree.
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
tg AS (SELECT *, CASE WHEN position('"name":"TravelType","values":["' IN tags) > 0 THEN split_part(substr(tags, position('"name":"TravelType","values":["' IN tags) + 31), '"', 1) END AS scene FROM rts),
ls AS (
  SELECT DISTINCT * FROM (
    SELECT 'reviewtags' AS source, session_id, order_id, review_id, order_day, checkin_day, scene,
           CASE WHEN body IS NULL THEN NULL
                WHEN scene = 'business' AND (contains(body, 'business trip') OR contains(body, 'client') OR contains(body, 'meeting') OR contains(body, 'conference') OR contains(body, 'working')) AND NOT contains(body, 'vacation') THEN 0
                WHEN scene IN ('couple', 'family_kids', 'friends') AND (contains(body, 'sightseeing') OR contains(body, 'getaway') OR contains(body, 'day trip') OR contains(body, 'vacation') OR contains(body, 'scenic')) AND NOT (contains(body, 'business trip') OR contains(body, 'client') OR contains(body, 'meeting') OR contains(body, 'conference') OR contains(body, 'exam') OR contains(body, 'test center') OR contains(body, 'interview') OR contains(body, 'hospital') OR contains(body, 'clinic') OR contains(body, 'checkup') OR contains(body, 'wedding')) THEN 1
           END AS label
    FROM tg) x
  WHERE label IS NOT NULL
),
lx AS (
  SELECT DISTINCT * FROM (
    SELECT 'reviewbody' AS source, session_id, order_id, review_id, order_day, checkin_day,
           CASE WHEN (contains(body, 'exam') OR contains(body, 'test center') OR contains(body, 'interview')) AND NOT (contains(body, 'sightseeing') OR contains(body, 'vacation') OR contains(body, 'getaway')) THEN 'exam' WHEN (contains(body, 'hospital') OR contains(body, 'clinic') OR contains(body, 'checkup') OR contains(body, 'medical')) THEN 'medical' WHEN (contains(body, 'concert') OR contains(body, 'live show')) THEN 'concert' END AS scene,
           CASE WHEN (contains(body, 'exam') OR contains(body, 'test center') OR contains(body, 'interview')) AND NOT (contains(body, 'sightseeing') OR contains(body, 'vacation') OR contains(body, 'getaway')) THEN 0 WHEN (contains(body, 'hospital') OR contains(body, 'clinic') OR contains(body, 'checkup') OR contains(body, 'medical')) THEN 0 WHEN (contains(body, 'concert') OR contains(body, 'live show')) THEN 1 END AS label
    FROM rts WHERE length(body) BETWEEN 10 AND 500) x
  WHERE label IS NOT NULL
),
samples AS (SELECT * FROM ls UNION ALL SELECT * FROM lx)
SELECT session_id, count(*) AS rows, count(*) FILTER (WHERE label = 0) AS necessary_rows,
       count(*) FILTER (WHERE label = 1) AS leisure_rows
FROM samples GROUP BY session_id
HAVING count(*) FILTER (WHERE label = 0) > 0 AND count(*) FILTER (WHERE label = 1) > 0
