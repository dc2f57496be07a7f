SELECT * FROM order_detail WHERE type = 'product'
