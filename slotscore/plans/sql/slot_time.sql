SELECT order_id, created_datetime, slot_time FROM (SELECT order_id, created_datetime, {{time_labels}} FROM order_detail) t
