SELECT * FROM order_detail
WHERE country = 'AR' AND app = 'rappi' AND make_date(year, month, day) >= DATE '2024-11-01'
