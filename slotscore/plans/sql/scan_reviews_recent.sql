SELECT * FROM reviews
WHERE country = 'AR' AND app = 'RP' AND year_month IN ('2024-11', '2024-12')
