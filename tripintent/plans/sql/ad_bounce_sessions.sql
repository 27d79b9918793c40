-- Ad-driven sessions whose hotel views all share one page type.
WITH ads AS (SELECT DISTINCT event_id FROM channel_touches WHERE channel = 'ad_external'),
h AS (
  SELECT session_id, day, event_id, page_type FROM page_views
  WHERE line = 'hotel' AND event_id IS NOT NULL AND event_id NOT IN ('', 'NULL')
)
SELECT session_id, min(day) AS first_day, count(*) AS rows, max(page_type) AS page_type
FROM h GROUP BY session_id
HAVING bool_or(event_id IN (SELECT event_id FROM ads))
   AND count(DISTINCT page_type) + max(CASE WHEN page_type IS NULL THEN 1 ELSE 0 END) = 1
