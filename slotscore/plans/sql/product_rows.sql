SELECT *, CAST(score_1 + score_2 + score_3 + score_4 + score_5 AS BIGINT) AS n_reviews
FROM {{agg_scores_by_product}}
