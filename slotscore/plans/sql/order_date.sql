SELECT order_id, created_datetime, CAST(created_datetime AS DATE) AS date FROM order_detail
