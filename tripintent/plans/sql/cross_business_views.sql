-- Cleaned views of 2026-05-31 whose device browsed tickets or packages for the same city that day.
WITH v AS (SELECT DISTINCT session_id, event_id, device_id, checkin_city FROM (SELECT DISTINCT day, user_id, checkin_day, session_id, user_key, device_id, poi_id, checkin_city, goods_id,
         page_type, stay_ms, event_id, attrs['query_id'] AS query_id, event_time
  FROM page_views
  WHERE line = 'hotel' AND location_type = 1 AND event_id IS NOT NULL AND event_id NOT IN ('', 'NULL')) c WHERE day = DATE '2026-05-31'),
t AS (
  SELECT DISTINCT device_id, checkin_city FROM page_views
  WHERE day = DATE '2026-05-31' AND line IN ('ticket', 'vacation')
)
SELECT v.session_id, v.event_id, v.device_id, v.checkin_city,
       CASE WHEN EXISTS (SELECT 1 FROM t WHERE t.device_id = v.device_id AND t.checkin_city = v.checkin_city)
            THEN 1 ELSE 0 END AS is_travel_session
FROM v
