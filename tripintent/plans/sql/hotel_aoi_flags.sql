-- Area flags per (hotel, area), each the max over the pair's rows.
SELECT poi_id, aoi_id, max(is_university) AS is_university, max(is_transportation_hub) AS is_transportation_hub,
       max(is_scenic_area) AS is_scenic_area, max(is_hospital) AS is_hospital,
       max(is_performance_sports_venue) AS is_performance_sports_venue,
       max(is_convention_center) AS is_convention_center, max(is_industrial_park) AS is_industrial_park
FROM hotel_areas GROUP BY poi_id, aoi_id
