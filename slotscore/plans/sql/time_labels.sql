CAST(hour(created_datetime) AS INTEGER) AS hour,
CASE WHEN hour(created_datetime) < 8 THEN '01 - Early'
     WHEN hour(created_datetime) < 11 THEN '02 - Breakfast'
     WHEN hour(created_datetime) < 16 THEN '03 - Lunch'
     WHEN hour(created_datetime) < 19 THEN '04 - Afternoon'
     WHEN hour(created_datetime) >= 19 THEN '05 - Dinner' END AS slot_time,
CAST(isodow(created_datetime) - 1 AS INTEGER) AS weekday,
dayname(created_datetime) AS day_name,
(isodow(created_datetime) >= 6 OR (isodow(created_datetime) = 5 AND hour(created_datetime) >= 19)) AS is_weekend,
NOT (isodow(created_datetime) >= 6 OR (isodow(created_datetime) = 5 AND hour(created_datetime) >= 19)) AS is_week,
CASE WHEN isodow(created_datetime) >= 6 OR (isodow(created_datetime) = 5 AND hour(created_datetime) >= 19)
     THEN 'weekend_' ELSE 'week_' END
  || CASE WHEN hour(created_datetime) < 8 THEN '01 - Early'
          WHEN hour(created_datetime) < 11 THEN '02 - Breakfast'
          WHEN hour(created_datetime) < 16 THEN '03 - Lunch'
          WHEN hour(created_datetime) < 19 THEN '04 - Afternoon'
          WHEN hour(created_datetime) >= 19 THEN '05 - Dinner' END AS slot_weektime
