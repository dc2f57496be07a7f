SELECT branch_id, branch_name, brand_id, brand_name, date, country, weekday, day_name,
       is_weekend, is_week, slot_time, slot_weektime,
       CAST(COALESCE(SUM(score_1), 0) AS BIGINT) AS score_1,
       CAST(COALESCE(SUM(score_2), 0) AS BIGINT) AS score_2,
       CAST(COALESCE(SUM(score_3), 0) AS BIGINT) AS score_3,
       CAST(COALESCE(SUM(score_4), 0) AS BIGINT) AS score_4,
       CAST(COALESCE(SUM(score_5), 0) AS BIGINT) AS score_5
FROM {{drop_null_keys}}
GROUP BY ALL
