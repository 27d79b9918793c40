-- Cleaned hotel page views of 2026-05-31.
SELECT DISTINCT day, user_id, checkin_day, session_id, user_key, device_id, poi_id, checkin_city, goods_id,
       page_type, stay_ms, event_id, attrs['query_id'] AS query_id, event_time
FROM page_views
WHERE day = DATE '2026-05-31' AND line = 'hotel' AND location_type = 1
  AND event_id IS NOT NULL AND event_id NOT IN ('', 'NULL')
