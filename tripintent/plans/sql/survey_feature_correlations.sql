-- Pearson correlation of simple per-session browsing features with the surveyed intention.
WITH samples AS (
  SELECT DISTINCT session_id, survey_intention AS y FROM survey_answers
  WHERE session_id IS NOT NULL AND survey_intention IS NOT NULL
),
wk AS (SELECT day, max(is_weekend) AS wk FROM calendar GROUP BY day),
f AS (
  SELECT p.session_id, count(*)::DOUBLE AS event_cnt, count(DISTINCT p.poi_id)::DOUBLE AS poi_cnt,
         sum(coalesce(p.stay_ms, 0)) / 1000.0 AS stay_time,
         count(*) FILTER (WHERE p.page_type IN ('search_home', 'search_suggest'))::DOUBLE AS search_cnt,
         avg(p.checkin_day - p.day) AS avg_lead, max(wk.wk)::DOUBLE AS weekend_checkin
  FROM page_views p LEFT JOIN wk ON wk.day = p.checkin_day
  WHERE p.session_id IN (SELECT session_id FROM samples)
  GROUP BY p.session_id
),
j AS (SELECT s.y, f.* FROM samples s LEFT JOIN f USING (session_id)),
l AS (
  SELECT 'event_cnt' AS feature, event_cnt AS x, y FROM j UNION ALL SELECT 'poi_cnt', poi_cnt, y FROM j
  UNION ALL SELECT 'stay_time', stay_time, y FROM j UNION ALL SELECT 'search_cnt', search_cnt, y FROM j
  UNION ALL SELECT 'avg_lead', avg_lead, y FROM j UNION ALL SELECT 'weekend_checkin', weekend_checkin, y FROM j
),
c AS (
  SELECT feature, count(*) AS pairs,
         CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0
              THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS correlation
  FROM l WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY feature
)
SELECT feature, pairs, correlation,
       row_number() OVER (ORDER BY abs(correlation) DESC NULLS LAST, feature)::INTEGER AS rank
FROM c
