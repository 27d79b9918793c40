-- Per anchor of 2026-05-31: mean lead and distance, holiday-night share, and lead and distance of ordered views.
WITH cal AS (
  SELECT day, max(CASE WHEN is_holiday = 1 THEN 1 ELSE 0 END) AS hol, max(holiday_type) AS htype
  FROM calendar GROUP BY day
),
hcity AS (SELECT poi_id, max(city) AS city FROM hotels WHERE poi_type = 1 GROUP BY poi_id),
cand AS (
  SELECT DISTINCT session_id, device_id, day, checkin_day, poi_id FROM page_views
  WHERE day BETWEEN DATE '2026-05-01' AND DATE '2026-05-31' AND location_type = 1 AND intent_eligible = 1
),
c AS (
  SELECT cand.*, hcity.city, coalesce(cal.hol, 0) AS hol, cal.htype
  FROM cand LEFT JOIN hcity USING (poi_id) LEFT JOIN cal ON cal.day = cand.checkin_day
),
links AS (
  SELECT DISTINCT a.session_id, b.session_id AS related_session_id
  FROM c a JOIN c b ON a.device_id = b.device_id
  WHERE a.day = DATE '2026-05-31'
    AND (a.checkin_day = b.checkin_day
         OR (a.hol = 1 AND a.htype = b.htype)
         OR (a.city = b.city AND abs(a.checkin_day - b.checkin_day) <= 1)
         OR (a.poi_id = b.poi_id AND abs(a.checkin_day - b.checkin_day) <= 3))
    AND (b.day >= DATE '2026-05-25' OR b.day >= a.checkin_day - CASE WHEN a.hol = 1 THEN 30 ELSE 14 END)
),
ev AS (
  SELECT DISTINCT day, user_id, checkin_day, session_id, user_key, device_id, poi_id, checkin_city, goods_id,
         page_type, stay_ms, event_id, attrs['query_id'] AS query_id, event_time
  FROM page_views
  WHERE day BETWEEN DATE '2026-05-01' AND DATE '2026-05-31' AND line = 'hotel' AND location_type = 1
    AND event_id IS NOT NULL AND event_id NOT IN ('', 'NULL')
),
bev AS (
  SELECT l.session_id AS anchor, e.* FROM links l JOIN ev e ON e.session_id = l.related_session_id
),
anchors AS (SELECT DISTINCT session_id AS anchor FROM links),
home AS (
  SELECT day, user_key, max(home_location) AS home FROM user_snapshots GROUP BY day, user_key
),
pt AS (
  SELECT day, user_key,
         CASE WHEN regexp_full_match(home, '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*,\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*')
              THEN CAST(trim(split_part(home, ',', 1)) AS DOUBLE) END AS lat,
         CASE WHEN regexp_full_match(home, '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*,\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*')
              THEN CAST(trim(split_part(home, ',', 2)) AS DOUBLE) END AS lon
  FROM home
),
h AS (SELECT poi_id, max(lat_e6) / 1e6 AS lat, max(lon_e6) / 1e6 AS lon FROM hotels WHERE poi_type = 1 GROUP BY poi_id),
o AS (
  SELECT DISTINCT day, session_id, poi_id, goods_id FROM order_events
  WHERE is_order = 1 AND event_id IS NOT NULL AND event_id NOT IN ('', 'NULL') AND goods_id > 0
),
so AS (
  SELECT DISTINCT * FROM stays
  WHERE day BETWEEN DATE '2025-06-01' AND DATE '2026-05-31' AND type = 1 AND biz_type <> 'bill'
    AND performance_type = 1 AND is_excluded = 0 AND (is_ordered = 1 OR is_consumed = 1)
),
hol AS (SELECT DISTINCT day FROM calendar WHERE is_holiday = 1),
hist AS (
  SELECT so.user_key, sum(so.room_nights) AS nights,
         coalesce(sum(CASE WHEN hol.day IS NOT NULL THEN so.room_nights END), 0.0) AS holiday_nights
  FROM so LEFT JOIN hol ON hol.day = so.checkin_day WHERE so.user_key IS NOT NULL GROUP BY so.user_key
),
x AS (
  SELECT b.anchor, b.checkin_day - b.day AS lead,
         CASE WHEN o.session_id IS NOT NULL THEN 1 ELSE 0 END AS is_order,
         hist.nights, hist.holiday_nights,
         sin(radians(pt.lat)) * sin(radians(h.lat))
           + cos(radians(pt.lat)) * cos(radians(h.lat)) * cos(radians(pt.lon) - radians(h.lon)) AS cosv
  FROM bev b
  LEFT JOIN pt ON pt.day = b.day AND pt.user_key = b.user_key
  LEFT JOIN h ON h.poi_id = b.poi_id
  LEFT JOIN o ON o.day = b.day AND o.session_id = b.session_id AND o.poi_id = b.poi_id AND o.goods_id = b.goods_id
  LEFT JOIN hist ON hist.user_key = b.user_key
),
y AS (SELECT *, 6371.004 * acos(CASE WHEN cosv > 1 THEN 1.0 WHEN cosv < -1 THEN -1.0 ELSE cosv END) AS dist FROM x)
SELECT a.anchor AS session_id, avg(y.lead)::DOUBLE AS avg_lead, avg(y.dist) AS avg_distance,
       CASE WHEN sum(y.nights) <> 0 THEN sum(y.holiday_nights) / sum(y.nights) END AS holiday_share,
       avg(CASE WHEN y.is_order = 1 THEN y.lead END)::DOUBLE AS order_avg_lead,
       coalesce(max(CASE WHEN y.is_order = 1 THEN y.dist END), 0.0) AS order_max_distance
FROM anchors a LEFT JOIN y ON y.anchor = a.anchor
GROUP BY a.anchor
