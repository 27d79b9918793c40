-- Calendar flags, weekend browsing and lead time of cleaned views of 2026-05-25 to 2026-05-31.
WITH v AS (
  SELECT DISTINCT day, session_id, event_id, checkin_day FROM (SELECT DISTINCT day, user_id, checkin_day, session_id, user_key, device_id, poi_id, checkin_city, goods_id,
         page_type, stay_ms, event_id, attrs['query_id'] AS query_id, event_time
  FROM page_views
  WHERE line = 'hotel' AND location_type = 1 AND event_id IS NOT NULL AND event_id NOT IN ('', 'NULL')) c
  WHERE day BETWEEN DATE '2026-05-25' AND DATE '2026-05-31'
),
cal AS (SELECT day, max(is_holiday) AS h, max(is_weekend) AS w, max(is_vacation) AS va FROM calendar GROUP BY day)
SELECT v.day, v.session_id, v.event_id, v.checkin_day,
       coalesce(cal.h, 0) AS is_holiday, coalesce(cal.w, 0) AS is_weekend, coalesce(cal.va, 0) AS is_vacation,
       CASE WHEN cal.h = 1 OR cal.w = 1 OR cal.va = 1 THEN 1 ELSE 0 END AS is_holiday_weekend_vacation,
       CASE WHEN isodow(v.day) IN (5, 6) THEN 1 ELSE 0 END AS is_booking_weekend,
       CAST(v.checkin_day - v.day AS INTEGER) AS lead_time
FROM v LEFT JOIN cal ON cal.day = v.checkin_day
