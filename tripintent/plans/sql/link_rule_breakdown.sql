-- Links of 2026-05-31 with the pairs that only one rule explains and the pairs the look-back cut.
WITH cal AS (
  SELECT day, max(CASE WHEN is_holiday = 1 THEN 1 ELSE 0 END) AS hol, max(holiday_type) AS htype
  FROM calendar GROUP BY day
),
hcity AS (SELECT poi_id, max(city) AS city FROM hotels WHERE poi_type = 1 GROUP BY poi_id),
cand AS (
  SELECT DISTINCT session_id, device_id, day, checkin_day, poi_id FROM page_views
  WHERE day BETWEEN DATE '2026-05-01' AND DATE '2026-05-31' AND location_type = 1 AND intent_eligible = 1
),
c AS (
  SELECT cand.*, hcity.city, coalesce(cal.hol, 0) AS hol, cal.htype
  FROM cand LEFT JOIN hcity USING (poi_id) LEFT JOIN cal ON cal.day = cand.checkin_day
),
combos AS (
  SELECT a.session_id AS s, b.session_id AS r,
         coalesce(a.checkin_day = b.checkin_day, false) AS r1,
         coalesce(a.hol = 1 AND a.htype = b.htype, false) AS r2,
         coalesce(a.city = b.city AND abs(a.checkin_day - b.checkin_day) <= 1, false) AS r3,
         coalesce(a.poi_id = b.poi_id AND abs(a.checkin_day - b.checkin_day) <= 3, false) AS r4,
         (b.day >= DATE '2026-05-25' OR b.day >= a.checkin_day - CASE WHEN a.hol = 1 THEN 30 ELSE 14 END) AS lb
  FROM c a JOIN c b ON a.device_id = b.device_id
  WHERE a.day = DATE '2026-05-31'
),
pairs AS (
  SELECT s, r, bool_or(r1) AS r1, bool_or(r2) AS r2, bool_or(r3) AS r3, bool_or(r4) AS r4,
         bool_or((r1 OR r2 OR r3 OR r4) AND coalesce(lb, false)) AS linked
  FROM combos WHERE r1 OR r2 OR r3 OR r4 GROUP BY s, r
)
SELECT count(DISTINCT CASE WHEN linked THEN s END) AS anchors,
       count(CASE WHEN linked THEN 1 END) AS links,
       count(CASE WHEN linked AND r1 AND NOT (r2 OR r3 OR r4) THEN 1 END) AS only_rule1,
       count(CASE WHEN linked AND r2 AND NOT (r1 OR r3 OR r4) THEN 1 END) AS only_rule2,
       count(CASE WHEN linked AND r3 AND NOT (r1 OR r2 OR r4) THEN 1 END) AS only_rule3,
       count(CASE WHEN linked AND r4 AND NOT (r1 OR r2 OR r3) THEN 1 END) AS only_rule4,
       count(CASE WHEN NOT linked THEN 1 END) AS cut_by_lookback
FROM pairs
