-- Distinct non-empty scenic landmark names of scenic areas, each list object parsed on its own.
WITH landmarks AS (
  SELECT DISTINCT json_extract_string(o, '$.landmark_name') AS name
  FROM (
    SELECT replace(unnest(regexp_extract_all(landmarks, '(\{[^{}]*\})', 1)), '''', '"') AS o
    FROM hotel_areas WHERE is_scenic_area = 1
  ) x
  WHERE json_valid(o) AND json_extract_string(o, '$.landmark_type') = 'scenic'
    AND json_extract_string(o, '$.landmark_name') <> ''
)
SELECT name AS landmark_name FROM landmarks
