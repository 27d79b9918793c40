-- Distinct hotel views and devices per hotel and event-time day.
SELECT CAST(event_time AS DATE) AS event_day, poi_id, count(DISTINCT event_id) AS views,
       count(DISTINCT device_id) AS devices
FROM page_views
WHERE line = 'hotel' AND location_type = 1 AND event_id IS NOT NULL AND event_id NOT IN ('', 'NULL')
  AND poi_id IS NOT NULL
GROUP BY ALL
