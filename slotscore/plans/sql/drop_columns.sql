SELECT * EXCLUDE (topping_id, topping_name, topping_units, topping_price) FROM order_detail
