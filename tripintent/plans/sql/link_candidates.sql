-- Distinct browsing records of 2026-05-01 to 2026-05-31 with the hotel's city and the check-in's holiday status.
WITH cal AS (
  SELECT day, max(CASE WHEN is_holiday = 1 THEN 1 ELSE 0 END) AS hol, max(holiday_type) AS htype
  FROM calendar GROUP BY day
),
hcity AS (SELECT poi_id, max(city) AS city FROM hotels WHERE poi_type = 1 GROUP BY poi_id),
cand AS (
  SELECT DISTINCT session_id, device_id, day, checkin_day, poi_id FROM page_views
  WHERE day BETWEEN DATE '2026-05-01' AND DATE '2026-05-31' AND location_type = 1 AND intent_eligible = 1
)
SELECT cand.session_id, cand.device_id, cand.day, cand.checkin_day, cand.poi_id, hcity.city,
       coalesce(cal.hol, 0) AS checkin_is_holiday, cal.htype AS checkin_holiday_type
FROM cand LEFT JOIN hcity USING (poi_id) LEFT JOIN cal ON cal.day = cand.checkin_day
