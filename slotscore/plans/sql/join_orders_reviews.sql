-- Every product line with every review row of its order; unreviewed lines once.
SELECT l.order_id, l.created_datetime, l.branch_id, l.branch_name, l.brand_id, l.brand_name,
       l.product_name, l.type, l.country, l.app, l.year, l.month, l.day,
       r.reviewed_at, r.rating_type, r.score,
       r.score_1, r.score_2, r.score_3, r.score_4, r.score_5, r.score_option
FROM {{load_order_products}} l
LEFT JOIN {{load_reviews}} r ON l.order_id = r.order_id
