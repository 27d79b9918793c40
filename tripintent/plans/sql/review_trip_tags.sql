-- The first trip type written in each distinct review tag text.
SELECT review_id, order_id, tags, CASE WHEN position('"name":"TravelType","values":["' IN tags) > 0 THEN split_part(substr(tags, position('"name":"TravelType","values":["' IN tags) + 31), '"', 1) END AS trip_tag
FROM (SELECT DISTINCT review_id, order_id, tags FROM reviews WHERE tags IS NOT NULL) r
