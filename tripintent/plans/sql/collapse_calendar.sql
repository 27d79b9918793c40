-- One calendar row per day, each column its own maximum.
SELECT day, max(holiday_name) AS holiday_name, max(holiday_type) AS holiday_type, max(is_holiday) AS is_holiday,
       max(is_weekend) AS is_weekend, max(is_vacation) AS is_vacation, max(day_of_week) AS day_of_week,
       max(is_festival) AS is_festival
FROM calendar GROUP BY day
