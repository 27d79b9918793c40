-- Each device's hotel browsing split into windows at gaps longer than 30 minutes.
WITH e AS (
  SELECT DISTINCT device_id, event_id, event_time, session_id FROM page_views
  WHERE line = 'hotel' AND event_id IS NOT NULL AND event_id NOT IN ('', 'NULL')
    AND device_id IS NOT NULL AND event_time IS NOT NULL
),
k AS (
  SELECT DISTINCT ON (device_id, event_id, event_time) * FROM e ORDER BY device_id, event_id, event_time, session_id
),
g AS (
  SELECT *, CASE WHEN lag(event_time) OVER (PARTITION BY device_id ORDER BY event_time) IS NULL
                   OR event_time - lag(event_time) OVER (PARTITION BY device_id ORDER BY event_time) > INTERVAL 30 MINUTE
              THEN 1 ELSE 0 END AS new_window
  FROM e
),
w AS (SELECT *, sum(new_window) OVER (PARTITION BY device_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS wid FROM g)
SELECT device_id, min(event_time) AS window_start, max(event_time) AS window_end,
       count(DISTINCT (event_id, event_time)) AS events, count(DISTINCT session_id) AS source_sessions
FROM w GROUP BY device_id, wid
