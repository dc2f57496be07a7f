SELECT branch_id, branch_name, brand_id, brand_name, date, country, weekday, day_name,
       is_weekend, is_week, slot_time, slot_weektime,
       CAST(COUNT(order_id) AS BIGINT) AS n_orders
FROM {{drop_null_keys}}
GROUP BY ALL
