-- Per day: raw page view rows, quarantined bad event ids, out-of-scope rows, accepted distinct rows, replays.
WITH r AS (SELECT * FROM page_views),
good AS (SELECT * FROM r WHERE event_id IS NOT NULL AND event_id NOT IN ('', 'NULL')),
acc AS (
  SELECT DISTINCT day, event_time, event_id, session_id, device_id, user_key, user_id, line, page_type, client_type,
         checkin_day, checkin_city, poi_id, goods_id, location_type, intent_eligible, stay_ms,
         list_sort(map_entries(attrs)) AS attrs
  FROM good WHERE location_type = 1
),
d AS (SELECT day, count(*) AS rows_in FROM r GROUP BY day),
q AS (SELECT day, count(*) AS n FROM r WHERE event_id IS NULL OR event_id IN ('', 'NULL') GROUP BY day),
o AS (SELECT day, count(*) AS n FROM good WHERE location_type IS NULL OR location_type <> 1 GROUP BY day),
a AS (SELECT day, count(*) AS n FROM acc GROUP BY day)
SELECT d.day, d.rows_in, coalesce(q.n, 0) AS quarantined, coalesce(o.n, 0) AS out_of_scope, coalesce(a.n, 0) AS accepted,
       d.rows_in - coalesce(q.n, 0) - coalesce(o.n, 0) - coalesce(a.n, 0) AS replays
FROM d LEFT JOIN q USING (day) LEFT JOIN o USING (day) LEFT JOIN a USING (day)
