SELECT s.* FROM product_fact_store s
WHERE NOT (s.country = 'AR' AND s.app = 'RP')
   OR (SELECT MIN(date) FROM {{fact_products_recent}}) IS NULL
   OR s.date < (SELECT MIN(date) FROM {{fact_products_recent}})
UNION ALL
SELECT * FROM {{fact_products_recent}}
