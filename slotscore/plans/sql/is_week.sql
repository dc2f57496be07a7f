SELECT order_id, created_datetime, is_week FROM (SELECT order_id, created_datetime, {{time_labels}} FROM order_detail) t
