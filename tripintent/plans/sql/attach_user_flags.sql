-- Value tiers (same-day snapshot) and membership bands (snapshot of max(day, 2026-05-28)) of last week's views.
WITH v AS (
  SELECT DISTINCT session_id, event_id, day, user_key, user_id FROM (SELECT DISTINCT day, user_id, checkin_day, session_id, user_key, device_id, poi_id, checkin_city, goods_id,
         page_type, stay_ms, event_id, attrs['query_id'] AS query_id, event_time
  FROM page_views
  WHERE line = 'hotel' AND location_type = 1 AND event_id IS NOT NULL AND event_id NOT IN ('', 'NULL')) c
  WHERE day BETWEEN DATE '2026-05-25' AND DATE '2026-05-31'
),
val AS (
  SELECT day, user_key,
         max(CASE WHEN value_level IN (6, 7, 9) THEN 1 ELSE 0 END) AS is_high_value,
         max(CASE WHEN value_level IN (5, 8) THEN 1 ELSE 0 END) AS is_mid_value,
         max(CASE WHEN value_level IN (1, 2, 3, 4) THEN 1 ELSE 0 END) AS is_low_value
  FROM user_snapshots GROUP BY ALL
),
mem AS (
  SELECT day, user_id,
         max(CASE WHEN member_level IN (4, 5, 6) THEN 1 ELSE 0 END) AS is_l4,
         max(CASE WHEN member_level IN (1, 2, 3) THEN 1 ELSE 0 END) AS is_l1_3
  FROM user_snapshots GROUP BY ALL
)
SELECT v.session_id, v.event_id, v.day, v.user_key, v.user_id,
       val.is_high_value, val.is_mid_value, val.is_low_value, mem.is_l4, mem.is_l1_3
FROM v
LEFT JOIN val ON val.day = v.day AND val.user_key = v.user_key
LEFT JOIN mem ON mem.day = greatest(v.day, DATE '2026-05-28') AND mem.user_id = v.user_id
