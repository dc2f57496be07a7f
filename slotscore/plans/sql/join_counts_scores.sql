SELECT c.branch_id, c.branch_name, c.brand_id, c.brand_name, c.date, c.country, c.weekday,
       c.day_name, c.is_weekend, c.is_week, c.slot_time, c.slot_weektime, c.n_orders,
       s.score_1, s.score_2, s.score_3, s.score_4, s.score_5
FROM {{agg_orders_by_slot}} c
JOIN {{agg_scores_by_slot}} s
  ON c.branch_id = s.branch_id AND c.branch_name = s.branch_name AND c.brand_id = s.brand_id
 AND c.brand_name = s.brand_name AND c.date = s.date AND c.country = s.country
 AND c.weekday = s.weekday AND c.day_name = s.day_name AND c.is_weekend = s.is_weekend
 AND c.is_week = s.is_week AND c.slot_time = s.slot_time AND c.slot_weektime = s.slot_weektime
