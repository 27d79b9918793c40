-- Room-type flags per goods id above 0.
SELECT goods_id,
       max(CASE WHEN room_type = 0 THEN 1 ELSE 0 END) AS is_king_room,
       max(CASE WHEN room_type = 1 THEN 1 ELSE 0 END) AS is_single_room,
       max(CASE WHEN room_type = 2 THEN 1 ELSE 0 END) AS is_double_room,
       max(CASE WHEN room_type = 3 THEN 1 ELSE 0 END) AS is_triple_room,
       max(CASE WHEN room_type = 4 THEN 1 ELSE 0 END) AS is_suite,
       max(CASE WHEN room_type = 5 THEN 1 ELSE 0 END) AS is_standalone,
       max(CASE WHEN room_type = 6 THEN 1 ELSE 0 END) AS is_dorm
FROM rooms WHERE goods_id > 0
GROUP BY goods_id
