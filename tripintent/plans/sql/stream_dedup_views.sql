-- Earliest delivery of each valid page view event id; ties by day, session and page type.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY event_time, day, session_id, page_type, device_id) AS rk
  FROM page_views WHERE event_id IS NOT NULL AND event_id NOT IN ('', 'NULL')
)
SELECT event_id, event_time, session_id, device_id, day, page_type FROM r WHERE rk = 1
