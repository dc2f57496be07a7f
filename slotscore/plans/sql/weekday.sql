SELECT order_id, created_datetime, weekday FROM (SELECT order_id, created_datetime, {{time_labels}} FROM order_detail) t
