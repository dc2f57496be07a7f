-- Product lines of AR / rappi loaded on or after 2024-11-01 (as_of 2024-12-10).
SELECT * FROM {{load_order_products}} l
WHERE make_date(l.year, l.month, l.day) >= DATE '2024-11-01'
