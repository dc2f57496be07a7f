SELECT order_id, created_datetime, slot_weektime FROM (SELECT order_id, created_datetime, {{time_labels}} FROM order_detail) t
