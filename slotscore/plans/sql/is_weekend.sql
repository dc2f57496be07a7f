SELECT order_id, created_datetime, is_weekend FROM (SELECT order_id, created_datetime, {{time_labels}} FROM order_detail) t
