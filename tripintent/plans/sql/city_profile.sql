-- Tier and tourism flags of every city that has a tier, each the max over all of the city's rows.
SELECT city,
       max(CASE WHEN list_contains(city_tourism, 'tourism_core') THEN 1 ELSE 0 END) AS is_tourism_core_city,
       max(CASE WHEN list_contains(city_tourism, 'tourism_big') THEN 1 ELSE 0 END) AS is_tourism_big_city,
       max(CASE WHEN list_contains(city_tourism, 'tourism_seasonal') THEN 1 ELSE 0 END) AS is_tourism_seasonal_city,
       max(CASE WHEN city_tier = 'tier1' THEN 1 ELSE 0 END) AS is_tier1_city,
       max(CASE WHEN city_tier = 'new_tier1' THEN 1 ELSE 0 END) AS is_new_tier1_city,
       max(CASE WHEN city_tier = 'tier2' THEN 1 ELSE 0 END) AS is_tier2_city,
       max(CASE WHEN city_tier = 'tier3' THEN 1 ELSE 0 END) AS is_tier3_city,
       max(CASE WHEN city_tier = 'tier4' THEN 1 ELSE 0 END) AS is_tier4_city,
       max(CASE WHEN city_tier = 'tier5' THEN 1 ELSE 0 END) AS is_tier5_city
FROM hotels
GROUP BY city
HAVING count(city_tier) > 0
