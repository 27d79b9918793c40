-- Devices with 40 or more hotel views of at most 3 hotels in 2026-05-25 to 2026-05-31 and no orders.
WITH v AS (
  SELECT device_id, count(*) AS views, count(DISTINCT poi_id) AS hotels FROM page_views
  WHERE line = 'hotel' AND poi_id IS NOT NULL AND device_id IS NOT NULL
    AND day BETWEEN DATE '2026-05-25' AND DATE '2026-05-31'
  GROUP BY device_id
),
o AS (
  SELECT device_id, count(DISTINCT order_id) AS orders FROM order_events
  WHERE is_order = 1 AND day BETWEEN DATE '2026-05-25' AND DATE '2026-05-31' GROUP BY device_id
)
SELECT v.device_id, v.views, v.hotels, coalesce(o.orders, 0) AS orders
FROM v LEFT JOIN o USING (device_id)
WHERE v.views >= 40 AND v.hotels <= 3 AND coalesce(o.orders, 0) = 0
