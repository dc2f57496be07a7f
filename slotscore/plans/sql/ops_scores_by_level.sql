-- Daily slot-fact totals per branch, per brand and per country.
SELECT level, member, date,
       CAST(SUM(n_orders) AS BIGINT) AS n_orders,
       CAST(SUM(score_1) AS BIGINT) AS score_1, CAST(SUM(score_2) AS BIGINT) AS score_2,
       CAST(SUM(score_3) AS BIGINT) AS score_3, CAST(SUM(score_4) AS BIGINT) AS score_4,
       CAST(SUM(score_5) AS BIGINT) AS score_5,
       CAST(SUM(score_n_orders) AS BIGINT) AS score_n_orders
FROM (
  SELECT 'branch' AS level, CAST(branch_id AS VARCHAR) AS member, * FROM {{fact_slot}}
  UNION ALL
  SELECT 'brand' AS level, CAST(brand_id AS VARCHAR) AS member, * FROM {{fact_slot}}
  UNION ALL
  SELECT 'country' AS level, country AS member, * FROM {{fact_slot}}
) t
GROUP BY level, member, date
