-- Cleaned views of 2026-05-31 whose session placed an order that day for the same hotel and goods.
WITH v AS (SELECT DISTINCT session_id, event_id, poi_id, goods_id FROM (SELECT DISTINCT day, user_id, checkin_day, session_id, user_key, device_id, poi_id, checkin_city, goods_id,
         page_type, stay_ms, event_id, attrs['query_id'] AS query_id, event_time
  FROM page_views
  WHERE line = 'hotel' AND location_type = 1 AND event_id IS NOT NULL AND event_id NOT IN ('', 'NULL')) c WHERE day = DATE '2026-05-31'),
o AS (
  SELECT session_id, poi_id, goods_id, min(order_key) AS order_key FROM order_events
  WHERE day = DATE '2026-05-31' AND is_order = 1 AND event_id IS NOT NULL AND event_id NOT IN ('', 'NULL')
    AND goods_id > 0
  GROUP BY ALL
),
hcity AS (SELECT poi_id, max(city) AS city FROM hotels WHERE poi_type = 1 GROUP BY poi_id),
haoi AS (SELECT DISTINCT poi_id FROM hotel_areas WHERE aoi_id IS NOT NULL)
SELECT v.session_id, v.event_id, v.poi_id, v.goods_id, o.order_key,
       CASE WHEN o.order_key IS NOT NULL OR o.session_id IS NOT NULL THEN 1 ELSE 0 END AS is_order,
       CASE WHEN o.session_id IS NOT NULL AND hcity.city IS NOT NULL THEN 1 ELSE 0 END AS is_order_city,
       CASE WHEN o.session_id IS NOT NULL AND haoi.poi_id IS NOT NULL THEN 1 ELSE 0 END AS is_order_aoi,
       CASE WHEN o.session_id IS NOT NULL THEN 1 ELSE 0 END AS is_order_poi,
       CASE WHEN o.session_id IS NOT NULL THEN 1 ELSE 0 END AS is_order_goods
FROM v
LEFT JOIN o ON o.session_id = v.session_id AND o.poi_id = v.poi_id AND o.goods_id = v.goods_id
LEFT JOIN hcity ON hcity.poi_id = v.poi_id
LEFT JOIN haoi ON haoi.poi_id = v.poi_id
