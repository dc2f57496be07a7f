SELECT branch_id, branch_name, brand_id, brand_name, date, country, weekday, day_name,
       is_weekend, is_week, slot_time, slot_weektime, score_option,
       CAST(COUNT(order_id) AS BIGINT) AS n_reviews,
       CAST(COALESCE(SUM(score_1), 0) AS BIGINT) AS score_1,
       CAST(COALESCE(SUM(score_2), 0) AS BIGINT) AS score_2,
       CAST(COALESCE(SUM(score_3), 0) AS BIGINT) AS score_3,
       CAST(COALESCE(SUM(score_4), 0) AS BIGINT) AS score_4,
       CAST(COALESCE(SUM(score_5), 0) AS BIGINT) AS score_5
FROM (
  SELECT DISTINCT order_id, branch_id, branch_name, brand_id, brand_name, date, country, weekday,
         day_name, is_weekend, is_week, slot_time, slot_weektime, score_option,
         score_1, score_2, score_3, score_4, score_5
  FROM {{labelled_order_reviews}}
) g
WHERE branch_id IS NOT NULL AND branch_name IS NOT NULL AND brand_id IS NOT NULL
  AND brand_name IS NOT NULL AND date IS NOT NULL AND country IS NOT NULL
  AND slot_time IS NOT NULL AND score_option IS NOT NULL
GROUP BY ALL
