-- Per anchor of 2026-05-31: total dwell and the rows and dwell of each page group, in seconds.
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
anchors AS (SELECT DISTINCT session_id AS anchor FROM links)
SELECT a.anchor AS session_id,
       coalesce(sum(coalesce(b.stay_ms, 0)), 0) / 1000.0 AS stay_time,
       count(CASE WHEN b.page_type IN ('search_home','search_suggest') THEN 1 END) AS search_cnt,
       coalesce(sum(CASE WHEN b.page_type IN ('search_home','search_suggest') THEN coalesce(b.stay_ms, 0) END), 0) / 1000.0 AS search_time,
       count(CASE WHEN b.page_type IN ('poi_list','poi_list_map') THEN 1 END) AS poi_list_cnt,
       coalesce(sum(CASE WHEN b.page_type IN ('poi_list','poi_list_map') THEN coalesce(b.stay_ms, 0) END), 0) / 1000.0 AS poi_list_time,
       count(CASE WHEN b.page_type IN ('poi_detail','poi_album') THEN 1 END) AS poi_info_cnt,
       coalesce(sum(CASE WHEN b.page_type IN ('poi_detail','poi_album') THEN coalesce(b.stay_ms, 0) END), 0) / 1000.0 AS poi_info_time,
       count(CASE WHEN b.page_type IN ('room_list') THEN 1 END) AS room_list_cnt,
       coalesce(sum(CASE WHEN b.page_type IN ('room_list') THEN coalesce(b.stay_ms, 0) END), 0) / 1000.0 AS room_list_time,
       count(CASE WHEN b.page_type IN ('room_detail','room_policy') THEN 1 END) AS room_info_cnt,
       coalesce(sum(CASE WHEN b.page_type IN ('room_detail','room_policy') THEN coalesce(b.stay_ms, 0) END), 0) / 1000.0 AS room_info_time,
       count(CASE WHEN b.page_type IN ('order_fill','order_pay') THEN 1 END) AS create_order_cnt,
       coalesce(sum(CASE WHEN b.page_type IN ('order_fill','order_pay') THEN coalesce(b.stay_ms, 0) END), 0) / 1000.0 AS create_order_time,
       count(CASE WHEN b.page_type IN ('review_list','review_detail') THEN 1 END) AS evaluate_cnt,
       coalesce(sum(CASE WHEN b.page_type IN ('review_list','review_detail') THEN coalesce(b.stay_ms, 0) END), 0) / 1000.0 AS evaluate_time
FROM anchors a LEFT JOIN bev b ON b.anchor = a.anchor
GROUP BY a.anchor
