SELECT * FROM {{review_coeff}} WHERE coeff >= 4 AND n_reviews > 4
