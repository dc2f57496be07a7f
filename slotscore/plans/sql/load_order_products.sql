-- Product lines of country AR and app rappi, without the topping columns.
SELECT order_id, created_datetime, branch_id, branch_name, brand_id, brand_name,
       product_name, type, country, app, year, month, day
FROM order_detail
WHERE country = 'AR' AND app = 'rappi' AND type = 'product'
