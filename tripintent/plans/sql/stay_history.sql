-- Room nights per user over 2025-06-01 to 2026-05-31, in total and on holiday check-ins.
WITH o AS (
  SELECT DISTINCT * FROM stays
  WHERE day BETWEEN DATE '2025-06-01' AND DATE '2026-05-31' AND type = 1 AND biz_type <> 'bill'
    AND performance_type = 1 AND is_excluded = 0 AND (is_ordered = 1 OR is_consumed = 1)
),
hol AS (SELECT DISTINCT day FROM calendar WHERE is_holiday = 1)
SELECT o.user_key, sum(o.room_nights) AS nights,
       coalesce(sum(CASE WHEN hol.day IS NOT NULL THEN o.room_nights END), 0.0) AS holiday_nights
FROM o LEFT JOIN hol ON hol.day = o.checkin_day
WHERE o.user_key IS NOT NULL
GROUP BY o.user_key
