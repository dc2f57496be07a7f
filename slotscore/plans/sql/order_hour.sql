SELECT order_id, created_datetime, CAST(hour(created_datetime) AS INTEGER) AS hour FROM order_detail
