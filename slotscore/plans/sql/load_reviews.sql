-- Reviews of country AR and source RP, reasons recoded as score_option.
SELECT order_id, reviewed_at, rating_type, score,
       score_1, score_2, score_3, score_4, score_5,
       {{recode}} AS score_option
FROM reviews
WHERE country = 'AR' AND app = 'RP'
