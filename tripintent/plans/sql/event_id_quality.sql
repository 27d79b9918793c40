-- Daily audit of event ids in the three tables that carry them.
WITH ids AS (
  SELECT 'page_views' AS source, day, event_id FROM page_views
  UNION ALL SELECT 'order_events', day, event_id FROM order_events
  UNION ALL SELECT 'channel_touches', day, event_id FROM channel_touches
),
per_id AS (SELECT source, day, event_id, count(*) AS n FROM ids GROUP BY ALL)
SELECT source, day, sum(n)::BIGINT AS rows,
       sum(CASE WHEN event_id IS NULL THEN n ELSE 0 END)::BIGINT AS null_ids,
       sum(CASE WHEN event_id = '' THEN n ELSE 0 END)::BIGINT AS empty_ids,
       sum(CASE WHEN event_id = 'NULL' THEN n ELSE 0 END)::BIGINT AS null_text_ids,
       sum(CASE WHEN event_id NOT IN ('', 'NULL') THEN n ELSE 0 END)::BIGINT AS valid_ids,
       count(CASE WHEN event_id NOT IN ('', 'NULL') AND n > 1 THEN 1 END)::BIGINT AS duplicate_ids
FROM per_id GROUP BY source, day
