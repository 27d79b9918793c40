-- Reviews usable for weak labels, once per source that makes them usable.
WITH base AS (SELECT * FROM reviews WHERE is_real = 1 AND is_risky = 0)
SELECT DISTINCT 'tags' AS source, review_id, order_id, body, tags FROM base
WHERE contains(tags, '"TravelType","values":["business"') OR contains(tags, '"TravelType","values":["couple"')
   OR contains(tags, '"TravelType","values":["family_kids"') OR contains(tags, '"TravelType","values":["friends"')
UNION
SELECT DISTINCT 'body' AS source, review_id, order_id, body, tags FROM base
WHERE length(body) BETWEEN 10 AND 500
