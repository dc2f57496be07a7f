SELECT product_name, CAST(SUM(n_reviews) AS BIGINT) AS n_reviews,
       CAST(date_diff('day', MIN(date), MAX(date)) AS INTEGER) AS days_product
FROM {{product_rows}}
GROUP BY product_name
