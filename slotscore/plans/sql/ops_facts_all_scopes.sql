-- Slot facts of every (country, app) scope of the product lines: each scope's
-- lines meet the RP reviews of their own country; app is the scope's tag.
SELECT branch_id, branch_name, brand_id, brand_name, date, country, weekday, day_name,
       is_weekend, is_week, slot_time, slot_weektime,
       CAST(COUNT(order_id) AS BIGINT) AS n_orders,
       CAST(COALESCE(SUM(score_1), 0) AS BIGINT) AS score_1,
       CAST(COALESCE(SUM(score_2), 0) AS BIGINT) AS score_2,
       CAST(COALESCE(SUM(score_3), 0) AS BIGINT) AS score_3,
       CAST(COALESCE(SUM(score_4), 0) AS BIGINT) AS score_4,
       CAST(COALESCE(SUM(score_5), 0) AS BIGINT) AS score_5,
       CAST(COALESCE(SUM(score_1), 0) + COALESCE(SUM(score_2), 0) + COALESCE(SUM(score_3), 0)
            + COALESCE(SUM(score_4), 0) + COALESCE(SUM(score_5), 0) AS BIGINT) AS score_n_orders,
       tag AS app
FROM (
  SELECT DISTINCT order_id, branch_id, branch_name, brand_id, brand_name, date, country, weekday,
         day_name, is_weekend, is_week, slot_time, slot_weektime, tag,
         score_1, score_2, score_3, score_4, score_5
  FROM (
    SELECT l.order_id, l.branch_id, l.branch_name, l.brand_id, l.brand_name, l.created_datetime,
           CAST(l.created_datetime AS DATE) AS date, l.country,
           CASE l.app WHEN 'rappi' THEN 'RP' WHEN 'peya' THEN 'PEYA' END AS tag,
           r.score_1, r.score_2, r.score_3, r.score_4, r.score_5,
           {{time_labels}}
    FROM (SELECT * FROM order_detail WHERE type = 'product') l
    LEFT JOIN (SELECT * FROM reviews WHERE app = 'RP') r
      ON l.order_id = r.order_id AND l.country = r.country
  ) j
) g
WHERE branch_id IS NOT NULL AND branch_name IS NOT NULL AND brand_id IS NOT NULL
  AND brand_name IS NOT NULL AND date IS NOT NULL AND country IS NOT NULL AND slot_time IS NOT NULL
GROUP BY ALL
