SELECT order_id, topping_price,
       CASE WHEN isnan(topping_price) OR isinf(topping_price) THEN NULL ELSE topping_price END
         AS topping_price_clean
FROM order_detail
