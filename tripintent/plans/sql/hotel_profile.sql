-- Type-1 hotels collapsed to one row per (hotel, city, coordinates) with star, type, tag and value flags.
SELECT poi_id, city, lat_e6, lon_e6,
       max(CASE WHEN star_level IN (0, 1, 2) THEN 1 ELSE 0 END) AS is_star2,
       max(CASE WHEN star_level = 3 THEN 1 ELSE 0 END) AS is_star3,
       max(CASE WHEN star_level = 4 THEN 1 ELSE 0 END) AS is_star4,
       max(CASE WHEN star_level = 5 THEN 1 ELSE 0 END) AS is_star5,
       max(CASE WHEN hotel_type = '[0]' THEN 1 ELSE 0 END) AS is_budget,
       max(CASE WHEN hotel_type = '[1]' THEN 1 ELSE 0 END) AS is_express,
       max(CASE WHEN hotel_type = '[2]' THEN 1 ELSE 0 END) AS is_business,
       max(CASE WHEN hotel_type = '[3]' THEN 1 ELSE 0 END) AS is_theme,
       max(CASE WHEN hotel_type = '[4]' THEN 1 ELSE 0 END) AS is_couple,
       max(CASE WHEN hotel_type = '[5]' THEN 1 ELSE 0 END) AS is_apartment,
       max(CASE WHEN hotel_type = '[6]' THEN 1 ELSE 0 END) AS is_inn,
       max(CASE WHEN hotel_type = '[7]' THEN 1 ELSE 0 END) AS is_homestay,
       max(CASE WHEN hotel_type = '[8]' THEN 1 ELSE 0 END) AS is_hostel,
       max(CASE WHEN hotel_type = '[9]' THEN 1 ELSE 0 END) AS is_farmstay,
       max(CASE WHEN hotel_type = '[10]' THEN 1 ELSE 0 END) AS is_family_guesthouse,
       max(CASE WHEN hotel_type = '[11]' THEN 1 ELSE 0 END) AS is_guesthouse,
       max(CASE WHEN hotel_type = '[12]' THEN 1 ELSE 0 END) AS is_resort_hotel,
       max(CASE WHEN hotel_type = '[13]' THEN 1 ELSE 0 END) AS is_villa,
       max(CASE WHEN list_has_any(tags, ['kids_club', 'family_suite', 'parent_child', 'kids_pool', 'baby_cot', 'playground', 'family_friendly', 'kids_meal']) THEN 1 ELSE 0 END) AS is_family,
       max(CASE WHEN list_has_any(tags, ['esports_room', 'gaming_pc', 'pro_keyboard', 'high_refresh_screen', 'gigabit_net', 'gaming_chair', 'esports_hotel', 'lan_party']) THEN 1 ELSE 0 END) AS is_esports,
       max(CASE WHEN value_level = 1 THEN 1 ELSE 0 END) AS is_scarce,
       max(CASE WHEN value_level = 2 THEN 1 ELSE 0 END) AS is_unique,
       max(CASE WHEN value_level = 3 THEN 1 ELSE 0 END) AS is_lowprice,
       max(CASE WHEN quality_type = 1 THEN 1 ELSE 0 END) AS is_good_quality
FROM hotels WHERE poi_type = 1
GROUP BY poi_id, city, lat_e6, lon_e6
