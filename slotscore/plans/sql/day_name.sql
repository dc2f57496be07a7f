SELECT order_id, created_datetime, day_name FROM (SELECT order_id, created_datetime, {{time_labels}} FROM order_detail) t
