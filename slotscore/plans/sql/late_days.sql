-- Order dates before 2024-11 of loaded lines with a review of 2024-11 or 2024-12.
SELECT DISTINCT CAST(created_datetime AS DATE) AS date
FROM {{load_order_products}} l
WHERE created_datetime < TIMESTAMP '2024-11-01'
  AND order_id IN (SELECT order_id FROM {{load_reviews_recent}} r WHERE order_id IS NOT NULL)
