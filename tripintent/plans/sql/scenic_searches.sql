-- Search query ids of 2026-05-31 whose keywords name a scenic landmark as a literal substring.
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
)
SELECT query_id, is_search_scenic FROM scenic
