-- Per session of 2026-05-31: its logged searches and how many name leisure or duty terms.
WITH v AS (
  SELECT DISTINCT session_id, attrs['query_id'] AS query_id FROM page_views
  WHERE day = DATE '2026-05-31' AND line = 'hotel' AND location_type = 1
    AND event_id IS NOT NULL AND event_id NOT IN ('', 'NULL')
),
t AS (
  SELECT DISTINCT query_id, regexp_replace(lower(keywords), '\s+', ' ', 'g') AS kw FROM searches
  WHERE query_id IS NOT NULL
),
p AS (SELECT DISTINCT v.session_id, t.query_id, t.kw FROM v JOIN t ON t.query_id = v.query_id)
SELECT s.session_id, count(p.query_id) AS queries,
       count(*) FILTER (WHERE contains(p.kw, 'beach') OR contains(p.kw, 'resort') OR contains(p.kw, 'lake')
                          OR contains(p.kw, 'falls') OR contains(p.kw, 'gardens') OR contains(p.kw, 'temple')
                          OR contains(p.kw, 'family room')) AS leisure_terms,
       count(*) FILTER (WHERE contains(p.kw, 'hospital') OR contains(p.kw, 'exam center')
                          OR contains(p.kw, 'conference') OR contains(p.kw, 'business district')
                          OR contains(p.kw, 'station')) AS duty_terms
FROM (SELECT DISTINCT session_id FROM v) s LEFT JOIN p USING (session_id)
GROUP BY s.session_id
