SELECT * FROM {{distinct_fact_rows}}
WHERE branch_id IS NOT NULL AND branch_name IS NOT NULL AND brand_id IS NOT NULL
  AND brand_name IS NOT NULL AND date IS NOT NULL AND country IS NOT NULL
  AND weekday IS NOT NULL AND day_name IS NOT NULL AND is_weekend IS NOT NULL
  AND is_week IS NOT NULL AND slot_time IS NOT NULL AND slot_weektime IS NOT NULL
