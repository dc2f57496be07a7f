-- Per fact and month, keys that agree or differ between the stored and the rebuilt fact of AR/RP.
SELECT 'fct_ops_orders_score_slottime' AS fact_table, CAST(DATE_TRUNC('month', COALESCE(s.date, f.date)) AS DATE) AS month,
       COUNT(*) FILTER (s.date = f.date AND (s.n_orders, s.score_1, s.score_2, s.score_3, s.score_4, s.score_5, s.score_n_orders) = (f.n_orders, f.score_1, f.score_2, f.score_3, f.score_4, f.score_5, f.score_n_orders)) AS n_same,
       COUNT(*) FILTER (s.date = f.date AND (s.n_orders, s.score_1, s.score_2, s.score_3, s.score_4, s.score_5, s.score_n_orders) <> (f.n_orders, f.score_1, f.score_2, f.score_3, f.score_4, f.score_5, f.score_n_orders)) AS n_changed,
       COUNT(*) FILTER (s.date IS NULL) AS n_missing,
       COUNT(*) FILTER (f.date IS NULL) AS n_stale,
       CAST(COALESCE(SUM(s.n_orders), 0) AS BIGINT) AS stored_total, CAST(COALESCE(SUM(f.n_orders), 0) AS BIGINT) AS rebuilt_total
FROM (SELECT branch_id, branch_name, brand_id, brand_name, date, country, weekday, day_name, is_weekend, is_week, slot_time, slot_weektime, SUM(n_orders) AS n_orders, SUM(score_1) AS score_1, SUM(score_2) AS score_2, SUM(score_3) AS score_3, SUM(score_4) AS score_4, SUM(score_5) AS score_5, SUM(score_n_orders) AS score_n_orders FROM slot_fact_store WHERE country = 'AR' AND app = 'RP' GROUP BY ALL) s
FULL JOIN {{fact_slot}} f
  ON s.branch_id = f.branch_id AND s.branch_name = f.branch_name AND s.brand_id = f.brand_id AND s.brand_name = f.brand_name AND s.date = f.date AND s.country = f.country AND s.weekday = f.weekday AND s.day_name = f.day_name AND s.is_weekend = f.is_weekend AND s.is_week = f.is_week AND s.slot_time = f.slot_time AND s.slot_weektime = f.slot_weektime
GROUP BY ALL
UNION ALL
SELECT 'fct_ops_orders_score_slottime_options' AS fact_table, CAST(DATE_TRUNC('month', COALESCE(s.date, f.date)) AS DATE) AS month,
       COUNT(*) FILTER (s.date = f.date AND (s.n_reviews, s.score_1, s.score_2, s.score_3, s.score_4, s.score_5) = (f.n_reviews, f.score_1, f.score_2, f.score_3, f.score_4, f.score_5)) AS n_same,
       COUNT(*) FILTER (s.date = f.date AND (s.n_reviews, s.score_1, s.score_2, s.score_3, s.score_4, s.score_5) <> (f.n_reviews, f.score_1, f.score_2, f.score_3, f.score_4, f.score_5)) AS n_changed,
       COUNT(*) FILTER (s.date IS NULL) AS n_missing,
       COUNT(*) FILTER (f.date IS NULL) AS n_stale,
       CAST(COALESCE(SUM(s.n_reviews), 0) AS BIGINT) AS stored_total, CAST(COALESCE(SUM(f.n_reviews), 0) AS BIGINT) AS rebuilt_total
FROM (SELECT branch_id, branch_name, brand_id, brand_name, date, country, weekday, day_name, is_weekend, is_week, slot_time, slot_weektime, score_option, SUM(n_reviews) AS n_reviews, SUM(score_1) AS score_1, SUM(score_2) AS score_2, SUM(score_3) AS score_3, SUM(score_4) AS score_4, SUM(score_5) AS score_5 FROM option_fact_store WHERE country = 'AR' AND app = 'RP' GROUP BY ALL) s
FULL JOIN {{fact_options}} f
  ON s.branch_id = f.branch_id AND s.branch_name = f.branch_name AND s.brand_id = f.brand_id AND s.brand_name = f.brand_name AND s.date = f.date AND s.country = f.country AND s.weekday = f.weekday AND s.day_name = f.day_name AND s.is_weekend = f.is_weekend AND s.is_week = f.is_week AND s.slot_time = f.slot_time AND s.slot_weektime = f.slot_weektime AND s.score_option = f.score_option
GROUP BY ALL
UNION ALL
SELECT 'fct_ops_orders_score_slottime_products' AS fact_table, CAST(DATE_TRUNC('month', COALESCE(s.date, f.date)) AS DATE) AS month,
       COUNT(*) FILTER (s.date = f.date AND (s.n_reviews, s.score_1, s.score_2, s.score_3, s.score_4, s.score_5) = (f.n_reviews, f.score_1, f.score_2, f.score_3, f.score_4, f.score_5)) AS n_same,
       COUNT(*) FILTER (s.date = f.date AND (s.n_reviews, s.score_1, s.score_2, s.score_3, s.score_4, s.score_5) <> (f.n_reviews, f.score_1, f.score_2, f.score_3, f.score_4, f.score_5)) AS n_changed,
       COUNT(*) FILTER (s.date IS NULL) AS n_missing,
       COUNT(*) FILTER (f.date IS NULL) AS n_stale,
       CAST(COALESCE(SUM(s.n_reviews), 0) AS BIGINT) AS stored_total, CAST(COALESCE(SUM(f.n_reviews), 0) AS BIGINT) AS rebuilt_total
FROM (SELECT branch_id, branch_name, brand_id, brand_name, date, country, weekday, day_name, is_weekend, is_week, slot_time, slot_weektime, product_name, SUM(n_reviews) AS n_reviews, SUM(score_1) AS score_1, SUM(score_2) AS score_2, SUM(score_3) AS score_3, SUM(score_4) AS score_4, SUM(score_5) AS score_5 FROM product_fact_store WHERE country = 'AR' AND app = 'RP' GROUP BY ALL) s
FULL JOIN {{fact_products}} f
  ON s.branch_id = f.branch_id AND s.branch_name = f.branch_name AND s.brand_id = f.brand_id AND s.brand_name = f.brand_name AND s.date = f.date AND s.country = f.country AND s.weekday = f.weekday AND s.day_name = f.day_name AND s.is_weekend = f.is_weekend AND s.is_week = f.is_week AND s.slot_time = f.slot_time AND s.slot_weektime = f.slot_weektime AND s.product_name = f.product_name
GROUP BY ALL
