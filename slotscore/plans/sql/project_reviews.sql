SELECT order_id, reviewed_at, rating_type, score, option,
       score_1, score_2, score_3, score_4, score_5
FROM {{scan_reviews_history}}
