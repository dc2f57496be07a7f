SELECT * FROM product_fact_store WHERE NOT (country = 'AR' AND app = 'RP')
UNION ALL
SELECT * FROM {{fact_products}}
