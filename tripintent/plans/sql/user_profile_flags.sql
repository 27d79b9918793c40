-- Life-stage, age, value, membership and persona flags per daily user snapshot.
SELECT day, user_key, max(home_location) AS home_location,
       max(CASE WHEN life_stage = 0 THEN 1 ELSE 0 END) AS is_college_student,
       max(CASE WHEN life_stage = 1 THEN 1 ELSE 0 END) AS is_adult_single,
       max(CASE WHEN life_stage = 2 THEN 1 ELSE 0 END) AS is_adult_married_no_kids,
       max(CASE WHEN life_stage = 3 THEN 1 ELSE 0 END) AS is_adult_married_with_kids,
       max(CASE WHEN life_stage = 4 THEN 1 ELSE 0 END) AS is_over_60,
       max(CASE WHEN age_range IN (1) THEN 1 ELSE 0 END) AS is_senior,
       max(CASE WHEN age_range IN (2, 3, 4) THEN 1 ELSE 0 END) AS is_middle_age,
       max(CASE WHEN age_range IN (5, 6, 7) THEN 1 ELSE 0 END) AS is_young,
       max(CASE WHEN age_range IN (8) THEN 1 ELSE 0 END) AS is_minor,
       max(CASE WHEN value_level IN (6, 7, 9) THEN 1 ELSE 0 END) AS is_high_value,
       max(CASE WHEN value_level IN (5, 8) THEN 1 ELSE 0 END) AS is_mid_value,
       max(CASE WHEN value_level IN (1, 2, 3, 4) THEN 1 ELSE 0 END) AS is_low_value,
       max(CASE WHEN member_level IN (4, 5, 6) THEN 1 ELSE 0 END) AS is_l4,
       max(CASE WHEN member_level IN (1, 2, 3) THEN 1 ELSE 0 END) AS is_l1_3,
       max(CASE WHEN segment = 'youth_campus' THEN 1 ELSE 0 END) AS is_youth_campus,
       max(CASE WHEN segment = 'business_elite' THEN 1 ELSE 0 END) AS is_business_elite,
       max(CASE WHEN segment = 'self_social' THEN 1 ELSE 0 END) AS is_self_social,
       max(CASE WHEN segment = 'practical_life' THEN 1 ELSE 0 END) AS is_practical_life,
       max(CASE WHEN segment = 'family_guardian' THEN 1 ELSE 0 END) AS is_family_guardian,
       max(CASE WHEN segment = 'vital_soldier' THEN 1 ELSE 0 END) AS is_vital_soldier,
       max(CASE WHEN segment = 'quality_visitor' THEN 1 ELSE 0 END) AS is_quality_visitor,
       max(CASE WHEN segment = 'kid_explorer' THEN 1 ELSE 0 END) AS is_kid_explorer,
       max(CASE WHEN segment = 'occasional_traveler' THEN 1 ELSE 0 END) AS is_occasional_traveler
FROM user_snapshots
GROUP BY day, user_key
