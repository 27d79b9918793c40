-- The rule classifier on 2026-05-31's views: far trips to touristic cities or on off-days are leisure.
WITH v AS (SELECT DISTINCT session_id, event_id, user_key, poi_id, checkin_day FROM (SELECT DISTINCT day, user_id, checkin_day, session_id, user_key, device_id, poi_id, checkin_city, goods_id,
         page_type, stay_ms, event_id, attrs['query_id'] AS query_id, event_time
  FROM page_views
  WHERE line = 'hotel' AND location_type = 1 AND event_id IS NOT NULL AND event_id NOT IN ('', 'NULL')) c WHERE day = DATE '2026-05-31'),
home AS (
  SELECT user_key, max(home_location) AS home FROM user_snapshots WHERE day = DATE '2026-05-31' GROUP BY user_key
),
pt AS (
  SELECT user_key,
         CASE WHEN regexp_full_match(home, '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*,\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*')
              THEN CAST(trim(split_part(home, ',', 1)) AS DOUBLE) END AS lat,
         CASE WHEN regexp_full_match(home, '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*,\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*')
              THEN CAST(trim(split_part(home, ',', 2)) AS DOUBLE) END AS lon
  FROM home
),
h AS (SELECT poi_id, max(lat_e6) / 1e6 AS lat, max(lon_e6) / 1e6 AS lon FROM hotels WHERE poi_type = 1 GROUP BY poi_id),
c AS (
  SELECT v.*, sin(radians(pt.lat)) * sin(radians(h.lat))
            + cos(radians(pt.lat)) * cos(radians(h.lat)) * cos(radians(pt.lon) - radians(h.lon)) AS cosv
  FROM v LEFT JOIN pt ON pt.user_key = v.user_key LEFT JOIN h ON h.poi_id = v.poi_id
),
d AS (
  SELECT session_id, event_id, poi_id, checkin_day,
         6371.004 * acos(CASE WHEN cosv > 1 THEN 1.0 WHEN cosv < -1 THEN -1.0 ELSE cosv END) AS distance_km
  FROM c
),
tour AS (
  SELECT poi_id, max(CASE WHEN len(city_tourism) > 0 THEN 1 ELSE 0 END) AS touristic
  FROM hotels WHERE poi_type = 1 GROUP BY poi_id
),
off AS (
  SELECT day, max(CASE WHEN is_weekend = 1 OR is_holiday = 1 THEN 1 ELSE 0 END) AS off_day FROM calendar GROUP BY day
)
SELECT d.session_id, d.event_id, d.distance_km,
       CASE WHEN d.distance_km IS NULL THEN NULL
            WHEN d.distance_km > 50 AND (tour.touristic = 1 OR off.off_day = 1) THEN 1 ELSE 0 END AS label,
       CASE WHEN d.distance_km IS NULL THEN 'unknown'
            WHEN d.distance_km > 50 AND (tour.touristic = 1 OR off.off_day = 1) THEN 'leisure'
            WHEN d.distance_km > 50 THEN 'intercity_necessary' ELSE 'local_necessary' END AS reason
FROM d LEFT JOIN tour USING (poi_id) LEFT JOIN off ON off.day = d.checkin_day
