-- Daily slot-fact totals over all branches and brands of the run.
SELECT date,
       CAST(SUM(n_orders) AS BIGINT) AS n_orders,
       CAST(SUM(score_1) AS BIGINT) AS score_1, CAST(SUM(score_2) AS BIGINT) AS score_2,
       CAST(SUM(score_3) AS BIGINT) AS score_3, CAST(SUM(score_4) AS BIGINT) AS score_4,
       CAST(SUM(score_5) AS BIGINT) AS score_5,
       CAST(SUM(score_n_orders) AS BIGINT) AS score_n_orders
FROM {{fact_slot}}
GROUP BY date
