-- Cleaned views of 2026-05-31 that came from a logged search, and whether it named a landmark.
WITH landmarks AS (
  SELECT DISTINCT json_extract_string(o, '$.landmark_name') AS name
  FROM (
    SELECT replace(unnest(regexp_extract_all(landmarks, '(\{[^{}]*\})', 1)), '''', '"') AS o
    FROM hotel_areas WHERE is_scenic_area = 1
  ) x
  WHERE json_valid(o) AND json_extract_string(o, '$.landmark_type') = 'scenic'
    AND json_extract_string(o, '$.landmark_name') <> ''
),
s AS (
  SELECT query_id, keywords FROM searches
  WHERE day = DATE '2026-05-31' AND length(query_id) >= 5
),
scenic AS (
  SELECT s.query_id,
         max(CASE WHEN EXISTS (SELECT 1 FROM landmarks l WHERE contains(s.keywords, l.name)) THEN 1 ELSE 0 END)
           AS is_search_scenic
  FROM s GROUP BY s.query_id
),
v AS (SELECT DISTINCT session_id, event_id, query_id FROM (SELECT DISTINCT day, user_id, checkin_day, session_id, user_key, device_id, poi_id, checkin_city, goods_id,
         page_type, stay_ms, event_id, attrs['query_id'] AS query_id, event_time
  FROM page_views
  WHERE line = 'hotel' AND location_type = 1 AND event_id IS NOT NULL AND event_id NOT IN ('', 'NULL')) c WHERE day = DATE '2026-05-31')
SELECT v.session_id, v.event_id, v.query_id,
       CASE WHEN scenic.query_id IS NOT NULL THEN 1 ELSE 0 END AS is_search,
       coalesce(scenic.is_search_scenic, 0) AS is_search_scenic
FROM v LEFT JOIN scenic ON scenic.query_id = v.query_id AND length(v.query_id) >= 5
