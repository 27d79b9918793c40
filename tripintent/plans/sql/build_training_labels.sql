-- The narrow training label set after both sampling rounds.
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
samples AS (SELECT * FROM ls UNION ALL SELECT * FROM lx),
conflicts AS (
  SELECT session_id FROM samples GROUP BY session_id
  HAVING count(*) FILTER (WHERE label = 0) > 0 AND count(*) FILTER (WHERE label = 1) > 0
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY session_id
    ORDER BY CASE WHEN source = 'reviewtags' THEN 0 ELSE 1 END, order_id, review_id, scene) AS rk
  FROM samples WHERE session_id NOT IN (SELECT session_id FROM conflicts)
),
dt AS (
  SELECT day,
         CASE WHEN max(CASE WHEN is_holiday = 1 OR is_festival = 1 THEN 1 ELSE 0 END) = 1 THEN 'Holiday'
              WHEN max(CASE WHEN day_of_week IN (5, 6) THEN 1 ELSE 0 END) = 1 THEN 'Weekend'
              ELSE 'Weekday' END AS t
  FROM calendar GROUP BY day
),
sdt AS (
  SELECT r.session_id, r.source, r.scene, r.label, r.order_id, r.review_id,
         coalesce(c.t, 'Weekday') AS checkin_date_type, coalesce(o.t, 'Weekday') AS order_date_type
  FROM ranked r LEFT JOIN dt c ON c.day = r.checkin_day LEFT JOIN dt o ON o.day = r.order_day
  WHERE r.rk = 1
),
sbs AS (
  WITH n AS (SELECT checkin_date_type, count(*) FILTER (WHERE scene = 'business') AS n FROM sdt GROUP BY 1),
  q AS (
    SELECT s.checkin_date_type, s.scene,
           CASE WHEN s.scene = 'exam' THEN (2 * n.n + 5) // 10
                WHEN s.scene = 'medical' THEN (2 * n.n + 8) // 16
                WHEN s.scene IN ('couple', 'family_kids', 'friends') THEN CASE s.checkin_date_type WHEN 'Holiday' THEN (2 * n.n * 68 + 32) // 64 WHEN 'Weekend' THEN (2 * n.n * 60 + 40) // 80 WHEN 'Weekday' THEN (2 * n.n * 32 + 68) // 136 ELSE 0 END
                ELSE 0 END AS quota
    FROM (SELECT DISTINCT checkin_date_type, scene FROM sdt) s JOIN n USING (checkin_date_type)
  ),
  r AS (
    SELECT *, row_number() OVER (PARTITION BY checkin_date_type, scene ORDER BY md5('round1' || session_id), session_id) AS rk
    FROM sdt WHERE scene <> 'business'
  )
  SELECT * FROM sdt WHERE scene = 'business'
  UNION ALL
  SELECT session_id, source, scene, label, order_id, review_id, checkin_date_type, order_date_type
  FROM r JOIN q USING (checkin_date_type, scene) WHERE rk <= quota
),
cap AS (
  WITH t AS (SELECT order_date_type, count(*) AS total FROM sbs GROUP BY 1),
  q AS (
    SELECT order_date_type,
           CASE order_date_type WHEN 'Holiday' THEN (2 * total * 75 + 100) // 200
                WHEN 'Weekend' THEN (2 * total * 65 + 100) // 200
                WHEN 'Weekday' THEN (2 * total * 40 + 100) // 200 ELSE 0 END AS quota
    FROM t
  ),
  r AS (
    SELECT *, row_number() OVER (PARTITION BY order_date_type ORDER BY md5('round2' || session_id), session_id) AS rk
    FROM sbs WHERE label = 1
  )
  SELECT * FROM sbs WHERE label = 0
  UNION ALL
  SELECT session_id, source, scene, label, order_id, review_id, checkin_date_type, order_date_type
  FROM r JOIN q USING (order_date_type) WHERE rk <= quota
)
SELECT session_id, label, scene, source, order_id, review_id, checkin_date_type, order_date_type FROM cap
