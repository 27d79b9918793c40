-- Session links of each run day from 2026-05-25 to 2026-05-31, each day linked on its own.
WITH cal AS (
  SELECT day, max(CASE WHEN is_holiday = 1 THEN 1 ELSE 0 END) AS hol, max(holiday_type) AS htype
  FROM calendar GROUP BY day
),
hcity AS (SELECT poi_id, max(city) AS city FROM hotels WHERE poi_type = 1 GROUP BY poi_id),
cand AS (
  SELECT DISTINCT session_id, device_id, day, checkin_day, poi_id FROM page_views
  WHERE day BETWEEN DATE '2026-04-25' AND DATE '2026-05-31' AND location_type = 1 AND intent_eligible = 1
),
c AS (
  SELECT cand.*, hcity.city, coalesce(cal.hol, 0) AS hol, cal.htype
  FROM cand LEFT JOIN hcity USING (poi_id) LEFT JOIN cal ON cal.day = cand.checkin_day
)
SELECT DISTINCT a.day, a.session_id, b.session_id AS related_session_id
FROM c a JOIN c b ON a.device_id = b.device_id
WHERE a.day BETWEEN DATE '2026-05-25' AND DATE '2026-05-31'
  AND b.day BETWEEN a.day - 30 AND a.day
  AND (a.checkin_day = b.checkin_day
       OR (a.hol = 1 AND a.htype = b.htype)
       OR (a.city = b.city AND abs(a.checkin_day - b.checkin_day) <= 1)
       OR (a.poi_id = b.poi_id AND abs(a.checkin_day - b.checkin_day) <= 3))
  AND (b.day >= a.day - 6 OR b.day >= a.checkin_day - CASE WHEN a.hol = 1 THEN 30 ELSE 14 END)
