SELECT * FROM {{product_rows}}
WHERE product_name IN (SELECT product_name FROM {{filter_product_gate}})
