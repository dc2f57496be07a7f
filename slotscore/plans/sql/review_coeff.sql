SELECT *, CASE WHEN n_reviews = 0 THEN NULL ELSE days_product::DOUBLE / n_reviews END AS coeff
FROM {{agg_product_stats}}
