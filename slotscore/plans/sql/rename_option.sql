SELECT order_id, reviewed_at, rating_type, score, score_1, score_2, score_3, score_4, score_5,
       country, app, year_month, option AS score_option
FROM reviews
