-- Reviews of AR / RP of months 2024-11 and 2024-12 (as_of 2024-12-10).
SELECT order_id, reviewed_at, rating_type, score,
       score_1, score_2, score_3, score_4, score_5,
       {{recode}} AS score_option
FROM reviews
WHERE country = 'AR' AND app = 'RP' AND year_month IN ('2024-11', '2024-12')
