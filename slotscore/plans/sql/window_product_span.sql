SELECT *, CAST(date_diff('day', MIN(date) OVER (PARTITION BY product_name),
                         MAX(date) OVER (PARTITION BY product_name)) AS INTEGER) AS days_product
FROM {{product_rows}}
