SELECT order_id, branch_id, branch_name, brand_id, brand_name, date, country, weekday, day_name,
       is_weekend, is_week, slot_time, slot_weektime,
       score_1, score_2, score_3, score_4, score_5
FROM {{labelled_order_reviews}}
